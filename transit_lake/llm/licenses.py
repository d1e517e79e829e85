"""Known licences in documents, found by the digest of their canonical text.

Texts that differ in case, punctuation, white space, copyright lines or equivalent spellings
have the same canonical form, so one equality join finds every known licence and notice. Both
the entire document and each of its lines are looked up: licences are files of their own, short
notices are single lines.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use alike; the right one is kept.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "whilst": "while",
    "version": "v",
}

PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Longer licence texts, one file each, named by SPDX identifier.
TEXT_FOLDER = Path(__file__).parent / "license_texts"

# Title lines that files put before texts which are published without one.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "ISC License (ISCL)", "ISC"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License", "The BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD License", "The BSD License"],
}

# Short licence texts and the usual one-line notices, by SPDX identifier.
KNOWN_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""{PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies.
{NO_WARRANTY}"""),
    ("0BSD", f"{PERMISSION}.\n{NO_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
]


def canonical(text: Column) -> Column:
    """Lower-case words with single blanks between them, without copyright lines."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(copyright|\(c\)|©|all rights reserved)(?! (notice|holder|owner)).*$", " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for variant, kept in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(kept))
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def editions(name: str, text: str) -> set[str]:
    """The forms in which a licence text is handed on: with a title, with bullets for numbers, without
    the instructions after its terms, and with older or newer addresses of its publisher."""
    found = {text, re.sub(r"(?m)^\d\. ", "* ", text)} if name.startswith("BSD") else {text}
    found |= {f"{title}\n{x}" for title in TITLES.get(name, []) for x in found if len(x) > 200}
    found |= {re.split(r"(?<=END OF TERMS AND CONDITIONS)", x)[0] for x in found}
    found |= {x.replace("https://", "http://") for x in found} | {re.sub("https?://", "https://", x) for x in found}
    return found | {re.sub(r"51 Franklin St(reet)?, Fifth Floor, Boston,\s+MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307", x) for x in found}


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the built-in list; any table of this form can take its place."""
    texts = KNOWN_TEXTS + [(path.stem, path.read_text("utf-8")) for path in sorted(TEXT_FOLDER.glob("*.txt"))]
    entries = [F.struct(F.lit(name).alias("license"), F.lit(x).alias("text")) for name, text in texts for x in sorted(editions(name, text))]
    return spark.range(1).select(F.inline(F.array(*entries)))


def license_matches(documents: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, license, scope, line) of every known licence: ``scope`` is ``text`` when the entire
    document is one, else ``line`` with the line's number from 0.

    Null texts, and texts or lines without any word, match nothing. Repeated documents give their
    matches each; a text known under several names gives all of them. Other columns are ignored.
    """
    digests = known.select("license", digest(F.col("text")).alias("digest")).where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct()
    texts = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    whole = texts.select("doc_id", F.lit("text").alias("scope"), F.lit(None).cast("int").alias("line"), digest(F.col("text")).alias("digest"))
    lines = (
        texts.where(F.contains("text", F.lit("\n")))
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "part"))
        .select("doc_id", F.lit("line").alias("scope"), "line", digest(F.col("part")).alias("digest"))
    )
    return whole.unionByName(lines).join(digests, "digest").select("doc_id", "license", "scope", "line")
