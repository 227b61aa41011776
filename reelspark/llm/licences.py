"""Licences of documents, by digest of canonical text.

A licence and a copy of it differ in case, punctuation, line breaks, copyright lines and spelling. Texts are
brought to one canonical form first, and then whole units are looked up by digest in a join with the known
licences: the whole document, and each of its lines for the one-line notices that grant a licence. For the whole
document, titles, names of holders and instructions that copies fill in or leave out are evened out too.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.quality import let
from reelspark.session import materialize, work_dir
from reelspark.sources.tables import read_table

#: Spellings that licence texts use for the same word; the second one is kept.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "sub licence": "sublicense", "organisation": "organization", "organisations": "organizations", "authorisation": "authorization",
    "authorised": "authorized", "favour": "favor", "merchantibility": "merchantability", "non infringement": "noninfringement",
    "copyright owner": "copyright holder", "copyright owners": "copyright holders", "https": "http",
}

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE"""

#: Short licence texts (longer ones are the files in ``licence_texts``) and the notices that stand for them, by SPDX identifier. ``{version}`` stands for each version listed.
LICENCE_TEXTS = [
    ("MIT", f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. {WARRANTY} AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License"), ("MIT", "Licensed under the MIT License"), ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
]
#: Notices that differ in their version only.
VERSIONED = [
    ("GPL-{version}.0", "This work is licensed under the GNU General Public License, version {version}", ("2", "3")),
    ("GPL-{version}.0", "Licensed under the GNU General Public License, version {version}", ("2", "3")),
    *[(f"CC-{kind}-{{version}}", f"{start} CC {kind} {{version}}", ("1.0", "2.0", "2.5", "3.0", "4.0"))
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for start in ("Licensed under", "This work is licensed under")],
]

_FAMILY = (r"(?:mit(?: 0)?|expat|x11|isc|zlib(?: libpng)?|0bsd|unlicense|(?:(?:new|modified|revised|simplified|original) )?"
           r"(?:[0234] clause )?bsd(?: (?:[0234]|zero|two|three|four) clause)?(?: (?:new or revised|simplified|original or old))?)")
#: Canonical lines above a licence text that are no part of it: its title, holders without a year, reserved rights.
HEADING = (rf"^(?:(?:(?:the )?(?:{_FAMILY} )?(?:open source |software )?license(?: {_FAMILY})?|(?:the )?{_FAMILY}|copyright [^\n]{{1,200}}|"
           r"boost software license version 1 0(?: august 17th 2003)?|all rights reserved)\n){1,50}")
#: Parts of canonical licence texts that differ between copies, and what stands for them.
VARIABLE = [
    (r"\b(?:[1-4]|[a-d]|i{1,3}|iv) (?=redistributions? (?:of source|in binary)|all advertising materials|neither the name)", ""),
    (r"(this product includes software developed by) .{1,200}? (?=neither the name)", "$1 "),
    (r"neither the names? of .{1,300}? may be used to endorse", "neither name may be used to endorse"),
    (r"(?:\b[1-4] )?\bthe names? of .{1,200}? may not be used to endorse", "neither name may be used to endorse"),
    (r"software is provided (?:by .{1,200}? )?as is and .{1,200}? disclaims? all", "software is provided as is and disclaims all"),
    (r"software is provided by .{1,200}? as is and any", "software is provided as is and any"),
    (r"in no event shall .{1,200}? be liable for any", "in no event shall be liable for any"),
    (r"modify and or distribute", "modify and distribute"),
    (r" including the next paragraph", ""),
    (r" (?:51 franklin st(?:reet)? (?:fifth floor|suite 500)|59 temple place(?: suite 330)?|675 mass ave) (?:boston|cambridge) ma [0-9 ]+ usa", ""),
    (r" http (?:www )?(?:fsf|gnu) org(?: licenses)?(?= everyone is permitted)", ""),
    (r" end of terms and conditions(?: appendix how to apply the apache license .{1,2000} limitations under the license)?$", ""),
    (r" end of terms and conditions (?:appendix )?how to apply these terms to your new .{1,4000}(?:that s all there is to it|"
     r"public license instead of this license(?: but first please read http www gnu org (?:philosophy|licenses) why not lgpl html)?)$", ""),
]


def canonical_lines(text: Column) -> Column:
    """Lines of a text in canonical form.

    Copyright lines go; case, punctuation and spacing are evened out; spellings follow `SPELLINGS`.
    """
    plain = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n(©]*(?:copyright\b[^\n]*(?:\d{4}|\(c\)|©)|\(c\)|©)[^\n]*$", "")
    plain = F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}\n]+", " ")
    words = "|".join(sorted(SPELLINGS, key=len, reverse=True))
    respell = lambda t: reduce(lambda done, pair: F.regexp_replace(done, rf"\b{pair[0]}\b", pair[1]), SPELLINGS.items(), t)
    respelt = let(plain, lambda t: F.when(t.rlike(rf"\b(?:{words})\b"), respell(t)).otherwise(t))
    return F.filter(F.transform(F.split(respelt, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _whole(lines: Column | str) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def _bare(lines: Column) -> Column:
    """A whole canonical text without its `HEADING`, and with its `VARIABLE` parts evened out."""
    joined = F.translate(F.regexp_replace(F.array_join(lines, "\n"), HEADING, ""), "\n", " ")
    even_out = lambda t: reduce(lambda done, pair: F.regexp_replace(done, *pair), VARIABLE, t)
    worded = r"\b(?:software is provided|end of terms and conditions|free software foundation)\b"
    return let(joined, lambda t: F.when(t.rlike(worded), even_out(t)).otherwise(t))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices as ``licence, text``."""
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files("reelspark.llm").joinpath("licence_texts").iterdir()]
    tags = [(name, f"SPDX-License-Identifier: {name}{more}") for name in ["ISC", *(name for name, _ in texts)]
            for more in ("", *(("-only", "-or-later") if "GPL" in name or "GFDL" in name else ()))]
    versioned = [(name.format(version=v), text.format(version=v)) for name, text, versions in VERSIONED for v in versions]
    rows = LICENCE_TEXTS + texts + tags + versioned
    return spark.createDataFrame(rows, "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``doc_id, text_digest, text_licence, licences`` per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``licences`` needs ``licence`` and ``text``; more columns are ignored. ``text_licence``
    is the licence whose text the whole document is, whatever its title and holder (the first by name if several are), else null;
    ``licences`` lists all found, as the whole text or as a line. Null, empty and punctuation-only texts match
    nothing. Repeated rows are judged one by one.
    """
    spark = docs.sparkSession
    known = licences.dropna(subset=["licence", "text"]).select("licence", canonical_lines(F.col("text")).alias("lines"))
    known = known.filter(F.size("lines") > 0).select("licence", F.explode(F.array_distinct(F.array(
        _whole("lines"), F.sha2(_bare(F.col("lines")), 256)))).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence"))
    known = materialize(known, work_dir(spark, "licences"))  # with its size known, Spark broadcasts it if it fits
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                       canonical_lines(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("lines"))
    digests = F.array_union(F.array("text_digest", "bare_digest"), F.transform("lines", lambda line: F.sha2(line, 256)))
    units = rows.withColumns({"text_digest": _whole("lines"), "bare_digest": F.sha2(_bare(F.col("lines")), 256)}).select(
        "doc_id", "row", "text_digest", "bare_digest", F.explode(digests).alias("digest"))
    return units.join(known, "digest", "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_digest").alias("text_digest"),
        F.min(F.when(F.col("digest").isin(F.col("text_digest"), F.col("bare_digest")), F.col("licence"))).alias("text_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences")).drop("row")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named by or contained in ``documents``."""
    return scan_licences(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), known_licences(spark))
