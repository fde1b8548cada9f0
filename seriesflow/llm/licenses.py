"""Finds known licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.texts import Tables

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

#: Whole licences in common wordings; files are named by SPDX identifier, and further wordings have a number after a plus sign.
WHOLE = [(f.name.removesuffix(".txt").split("+")[0], f.read_text("utf-8")) for f in sorted(files("seriesflow.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name)]
#: Known texts: SPDX identifier (or a plain name) and text, whole licences first, then one-line notices.
KNOWN = [
    *WHOLE,
    ("MIT", MIT),
    ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("MIT", "MIT License\n\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n\n" + ISC),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]
#: Spellings that mean the same, as words of the canonical form.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "noninfringement": "non infringement", "whilst": "while", "organisation": "organization"}
#: Lines that name a holder: they differ from copy to copy.  "All rights reserved" after a holder belongs to them.
HOLDER = r"(?im)^[\s/*#;-]*(?:copyright\b|\(c\)|©)[^\n]*(?:\(c\)|©|\d{4})[^\n]*$"

#: The clause of the BSD licences that names a holder, in canonical form.  The name ends where the clause goes on or begins again,
#: and nothing is read twice, so names of any length take one pass.
NAMED = r"neither the names? of (?:(?! nor the names|neither the name).)*+ nor the names"
UNNAMED = "neither the name of the copyright holder nor the names"


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines and holders' names, with each run of other characters than letters and digits as one space, in one spelling."""
    out = F.lower(F.regexp_replace(text, HOLDER, " "))
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for old, new in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.trim(F.regexp_replace(out, NAMED, UNNAMED))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    rows = spark.createDataFrame(known, "license string, known string")
    return rows.select(digest(F.col("known")).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Matches each whole text of ``docs``, and each of its lines as a text of its own, with the ``known`` licence texts.

    Returns for each row ``doc_id``, ``license`` (of a text that is nothing but a licence, else null), ``notices`` (sorted licences
    of its lines) and ``text_digest`` of the canonical form.  Null and empty texts match nothing.  Other columns are ignored.
    """
    tables = Tables(docs.sparkSession, "licenses")
    digests = F.broadcast(tables.keep(known_digests(docs.sparkSession, KNOWN if known is None else known)))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("mark"), text.alias("text"))
    lines = rows.select("doc_id", "mark", F.explode(F.split("text", "\n")).alias("line")).where(F.length("line") > 0)
    found = lines.withColumn("digest", digest(F.col("line"))).join(digests, "digest")
    notices = tables.keep(found.groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set("license")).alias("notices")))
    whole = rows.select("doc_id", "mark", digest(F.col("text")).alias("digest")).join(digests, "digest", "left")
    a, b = whole.alias("a"), notices.alias("b")
    same = (F.col("a.mark") == F.col("b.mark")) & F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))
    empty = F.array().cast("array<string>")
    return a.join(b, same, "left").select("a.doc_id", "license", F.coalesce("notices", empty).alias("notices"), F.col("digest").alias("text_digest"))
