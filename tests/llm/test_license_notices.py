"""Dice coefficients of license notices against a plain comparison with every template."""

import re
import textwrap

from repdesk.llm.license_notices import LEAST_DICE, TEMPLATES, license_notices

SCHEMA = "doc_id long, text string, line string, notice int"


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def plain(rows):
    """Every line, and every run of a template's length from the start of a line; the best of those that overlap."""
    pairs = lambda w: {*zip(w, w[1:])}
    out = {}
    for i, text in rows:
        lines = [words(x) for x in (text or "").split("\n")]
        found = []
        for a, line in enumerate(lines):
            ahead = [(k, w) for k in range(a, min(a + 64, len(lines))) for w in lines[k]] if line and len(lines) > 1 else []
            for name, t in ((name, words(t)) for name, ts in TEMPLATES.items() for t in ts):
                for unit, end in ((line, a), ([w for _, w in ahead[:len(t)]], ahead[:len(t)][-1][0] if ahead else a)):
                    dice = 2 * len(pairs(unit) & pairs(t)) / (len(pairs(unit)) + len(pairs(t)))
                    if dice >= LEAST_DICE and (unit is line or end > a):
                        found.append((-dice, a + 1, end + 1, name))
        for d, a, b, name in found:
            if not any(x <= b and a <= y and (e, x, y, n) < (d, a, b, name) for e, x, y, n in found):
                out[i, a] = (b, name, round(-d, 9))
    return out


def found(df):
    return {(r.doc_id, r.line): (r.last_line, r.license, round(r.dice, 9)) for r in license_notices(df).collect()}


def test_matches_plain_comparison(spark):
    mit, gpl, bsd = TEMPLATES["MIT"][3], TEMPLATES["GPL-3.0"][1], TEMPLATES["BSD-3-Clause"][0]
    comment = lambda text, mark, width=72: "\n".join(mark + x for x in textwrap.wrap(text, width))
    code = "\n".join(f"    total = total + value[{k}]  # step {k}" for k in range(200))
    texts = ["Some words.\nReleased under the MIT license\nmore", "This work is licensed under the GNU General Public License, version 3.", "  LICENSED under the Apache License - version 2.0  ",
             "We talked about the license under which the general public may enter.", None, "", "\n\n", mit, mit.replace(", ", ",\n"), "the mit " * 30_000, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
             comment(gpl, "# ") + "\n" + code, code + "\n" + comment(gpl, " * ", 30) + "\n" + code,
             "MIT License\n\nCopyright (c) 2024 Somebody\n\n" + comment(mit, "", 78) + "\n\nThe above copyright notice shall be included.",
             comment(mit, "// ") + "\n" + comment(bsd, "// ") + "\n" + code, "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone is permitted to copy"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(*r, "x", 1) for r in rows * 2], SCHEMA)
    got, want = found(df), plain(rows)
    assert got == want
    assert [sorted(v[1] for k, v in got.items() if k[0] == i) for i in range(11, 16)] == [["GPL-3.0"], ["GPL-3.0"], ["MIT"], ["BSD-3-Clause", "MIT"], ["GPL-3.0"]]
    assert license_notices(df.limit(0)).collect() == []
