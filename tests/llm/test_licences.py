"""Licence lookup by canonical digest."""

from __future__ import annotations

from pathlib import Path

from reelspark.llm.licences import LICENCE_TEXTS, known_licences, scan_licences

TEXTS = Path(__file__).parents[2] / "reelspark/llm/licence_texts"


def test_variants_of_a_licence_share_its_digest(spark):
    mit, isc = LICENCE_TEXTS[0][1], LICENCE_TEXTS[1][1]
    dressed = "Copyright (c) 1999 Some One\n(C) 2001 Another, Inc.\n * © 2003\n" + "\n# ".join(mit.lower().split(" "))
    texts = {
        1: mit, 2: dressed, 3: isc.replace("AND", "and").replace("permission notice", "permission  notice,"), 4: mit[:-20],
        5: "Some prose.\n\tReleased under the MIT Licence!\nMore prose.", 6: "He said: released under the MIT License, then left.",
        7: "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
        8: "", 9: None, 10: " ...\n", 11: "word " * 200_000 + "\nLicensed under the Apache License, Version 2.0.",
        12: "Licensed under the APACHE LICENCE; version 2.0",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, licence string")
    found = {r.doc_id: (r.text_licence, r.licences) for r in scan_licences(docs, known_licences(spark)).collect()}
    assert found == {
        1: ("MIT", ["MIT"]), 2: ("MIT", ["MIT"]), 3: ("ISC", ["ISC"]), 4: (None, []), 5: (None, ["MIT"]), 6: (None, []),
        7: (None, ["CC-BY-NC-4.0", "GPL-3.0"]), 8: (None, []), 9: (None, []), 10: (None, []), 11: (None, ["Apache-2.0"]),
        12: ("Apache-2.0", ["Apache-2.0"]),
    }


def test_own_licences_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Use it freely."), (1, "Use it freely."), (None, "x")], "doc_id long, text string")
    own = spark.createDataFrame([("b", "use it FREELY"), ("a", "Use it freely"), ("c", None), ("d", " ")], "licence string, text string")
    assert sorted(str(r.text_licence) for r in scan_licences(docs, own).collect()) == ["None", "a", "a"]
    assert scan_licences(docs.limit(0), own).collect() == []
    assert {r.text_licence for r in scan_licences(docs, own.limit(0)).collect()} == {None}


def test_licence_files_as_published(spark):
    text = lambda name: (TEXTS / f"{name}.txt").read_text()
    mit, isc, bsd, gpl, apache = LICENCE_TEXTS[0][1], LICENCE_TEXTS[1][1], text("BSD-3-Clause"), text("GPL-2.0"), text("Apache-2.0")
    terms = bsd[bsd.index("Redistribution"):]
    # the holders are made up for the test
    own = terms.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ").replace("the University", "Some One").replace(
        "THE REGENTS AND", "THE COPYRIGHT HOLDERS AND").replace("THE REGENTS OR", "THE COPYRIGHT OWNER OR")
    cases = [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 Some One\n\n{mit}"), ("MIT", f"The MIT License (MIT)\n=====\nCopyright Some One\nAll rights reserved.\n{mit}"),
        ("ISC", f"ISC License\n\nCopyright (c) 2004 Some One\n\n{isc.replace('and/or', 'and').replace('THE AUTHOR', 'SOME ONE')}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2009, Some One\nAll rights reserved.\n\n{own}"),
        ("BSD-2-Clause", f"Copyright (c) 2009, Some One\nAll rights reserved.\n\n{text('BSD-2-Clause')}"),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2019 Some One")), ("Apache-2.0", apache[:apache.index("   APPENDIX")]),
        ("GPL-2.0", gpl[:gpl.index("            How to Apply")]), ("GPL-2.0", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        (None, f"MIT License\n{mit}\nBut not on Sundays."), (None, "MIT License\nCopyright Some One\nAll rights reserved."),
        *[(f.stem, f.read_text()) for f in sorted(TEXTS.iterdir())],
    ]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.text_licence for r in scan_licences(docs, known_licences(spark)).collect()}
    assert [found[i] for i in range(len(cases))] == [name for name, _ in cases]
