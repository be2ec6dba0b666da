"""Licence detection by canonical digests of entire texts.

A text is brought to a canonical form: copyright statements left out, lower
case, equivalent spellings unified (licence and license, "version 3" and "v3"),
and everything but letters and digits as single spaces. Its digest is then
looked up among the digests of known licence texts, with and without the
licence's name as a heading, with an equi-join, so only entire texts count,
never similar ones.

The lookup is applied to whole documents and to each of their lines as a text
of its own, since corpora carry licence notices as lines. Null and blank texts
match nothing. Only the digests of the known texts are sent to all tasks;
documents aren't shuffled by their text.

The known texts are the notices and short licences below and the full texts in
``licenses``, each named by its SPDX id; ``scan`` takes a table of others.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.tables import read_columns

# (SPDX id, text): notices that name a licence, and short licences in full.
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
        "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
        "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
        "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        'shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
        "OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR "
        "THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
)
FULL_TEXTS = Path(__file__).parent / "licenses"
# Headings other than the SPDX id with "License".
HEADINGS = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD License", "Simplified BSD License", "The 2-Clause BSD License"),
    "BSD-3-Clause": ("BSD License", "New BSD License", "The 3-Clause BSD License"),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("The zlib/libpng License",),
}
# Whom the BSD texts exempt from liability, and how their conditions are listed.
BSD_HOLDERS = ("COPYRIGHT HOLDER OR CONTRIBUTORS", "COPYRIGHT HOLDERS OR CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS")
BSD_ITEM = re.compile(r"(?m)^\s*\d\.\s+")
# Words after "copyright" in running text, where a wrapped line may begin with it.
NO_HOLDER = (
    r"(?:notices?|holders?|owners?|licen[cs]\w*|laws?|interests?|statements?|disclaimers?|treat(?:y|ies)|protection|permissions?|rights?|status|"
    r"infringements?|and|or|in|on|of|to|is|are|as|may|shall|for|from|with|that|which|under)\b"
)
# A line that states a copyright: the word with (c), a year or a holder's name. Longer lines have other text too.
STATEMENT = (
    r"(?m)^[ \t]*(?:(?i:copyright)[ \t:]*(?:\((?i:c)\)|©|[<\[{]|\d{4}|(?:(?i:by|the)[ \t]+)?(?!(?i:" + NO_HOLDER + r"))\p{Lu})|"
    r"\((?i:c)\)[ \t]*\d{4}|©|(?i:all rights reserved)\b).{0,200}$"
)
# (pattern, replacement) on lower-case text.
PATTERNS = (
    (r"(?<=\p{L}{3})is(?=(?:e[sd]?|ing|ations?)\b)", "iz"),
    (r"\bv(?:er(?:sion)?)?\.?(?=\s*\d)", "v "),
    (r"[^\p{L}\p{N}\n]+", " "),
)
# Spellings that count as the same, as (found, put in its place), applied in this order after the patterns.
SPELLINGS = (
    ("licenc", "licens"),
    ("sub licens", "sublicens"),
    ("non commercial", "noncommercial"),
    ("noncommercial", "nc"),
    ("copyright owner", "copyright holder"),
    ("per cent", "percent"),
    ("dgement", "dgment"),
    ("ll", "l"),
    ("avour", "avor"),
    ("labour", "labor"),
    ("centre", "center"),
    ("logue", "log"),
    ("programme", "program"),
    ("analyse", "analyze"),
    ("artefact", "artifact"),
    ("offence", "offense"),
    ("practize", "practice"),
    ("whilst", "while"),
)


def canonical_lines(text: Column) -> Column:
    """The canonical forms of a text's lines, without those that have no letters or digits."""
    form = F.translate(F.coalesce(text, F.lit("")), "\r\x0b\x0c\x85\u2028\u2029", "\n" * 6)
    form = F.lower(F.regexp_replace(form, STATEMENT, " "))
    for pattern, replacement in PATTERNS:
        form = F.regexp_replace(form, pattern, replacement)
    for found, replacement in SPELLINGS:
        form = F.replace(form, F.lit(found), F.lit(replacement))
    return F.filter(F.transform(F.split(form, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical(text: Column) -> Column:
    """The canonical form of a text; empty if it has no letters or digits."""
    return F.array_join(canonical_lines(text), " ")


def known_texts(spark: SparkSession) -> DataFrame:
    """``(license, text)`` of common notices and licences, with the usual variants of their wording."""
    rows = list(KNOWN_TEXTS)
    for file in sorted(FULL_TEXTS.glob("*.txt")):
        text = file.read_text(encoding="utf-8")
        name = file.name.removesuffix(".txt").removesuffix(".regents")
        texts = {text}
        if name.startswith("BSD-"):
            plain = " ".join(BSD_ITEM.sub("", text).split()), " ".join(text.split())
            texts |= {t.replace(BSD_HOLDERS[0], holder).replace(BSD_HOLDERS[2], holder) for t in plain for holder in BSD_HOLDERS}
        rows += [(name, t) for t in sorted(texts)]
    rows += [(name, f"{heading}\n{text}") for name, text in rows for heading in HEADINGS.get(name, ())]
    return spark.createDataFrame(rows, "license string, text string")


def known_digests(known: DataFrame) -> DataFrame:
    """``(digest, license)`` of the texts of ``known``, each alone and under its usual headings."""
    forms = known.select("license", canonical(F.col("license")).alias("name"), canonical(F.col("text")).alias("form")).where("form != ''")
    # As in "MIT License", "The MIT License" and "The MIT License (MIT)".
    headings = [F.format_string(h, "name", "name") for h in ("", "%s license ", "the %s license ", "%s license %s ", "the %s license %s ")]
    headed = forms.select("license", F.explode(F.array(*[F.concat(h, "form") for h in headings])).alias("form"))
    return headed.select(F.sha2("form", 256).alias("digest"), "license").distinct()


def row_hash(text_col: str) -> Column:
    """Tells rows that share an id apart; those that also share their text have the same licences."""
    return F.xxhash64(text_col).alias("row_hash")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: DataFrame | None = None) -> DataFrame:
    """One row for each text with a known one: its id, ``row_hash``, ``license`` if the whole text is one, and ``notices``, those its lines are.

    ``known`` holds the texts to look for as ``(license, text)``, by default ``known_texts``. Rows that share an id
    are told apart by ``row_hash``, and a null id is an id like any other; rows equal in id and text give one row.
    """
    lines = docs.select(id_col, row_hash(text_col), canonical_lines(F.col(text_col)).alias("_lines"))

    def part(whole: bool, form: Column) -> Column:
        return F.struct(F.lit(whole).alias("whole"), F.sha2(form, 256).alias("digest"))

    # A line is looked up on its own and as part of the whole text.
    parts = F.concat(F.array(part(True, F.array_join("_lines", " "))), F.transform(F.array_distinct("_lines"), lambda line: part(False, line)))
    digests = lines.select(id_col, "row_hash", F.explode(parts).alias("_part")).select(id_col, "row_hash", "_part.*")
    found = digests.join(F.broadcast(known_digests(known_texts(docs.sparkSession) if known is None else known)), "digest")
    return found.groupBy(id_col, "row_hash").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every document that is one, or has lines that name one; ``license`` and ``notices`` are null elsewhere."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    rows, found = docs.select("doc_id", row_hash("text")), scan(docs)
    same = rows["doc_id"].eqNullSafe(found["doc_id"]) & (rows["row_hash"] == found["row_hash"])
    return rows.join(found, same, "left").select(rows["doc_id"], "license", "notices")
