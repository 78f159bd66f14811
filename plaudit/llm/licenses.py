"""Licence detection by digests of canonical texts.

A text is brought to a canonical form: lower case, without copyright lines and
punctuation, white space folded, and British and other equivalent spellings
replaced.  The digest of the whole text, and of each of its lines, is then
looked up among the digests of known licences and notices.  The full licence
texts lie in the folder ``license_texts``, named by SPDX.  In whole texts, names
of holders in BSD licences and old addresses in GNU licences make no difference.

Defined results: a null or empty text states no licence.  Rows that repeat both
id and text count as one document.
"""

from __future__ import annotations

from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.common import broadcast_if_fits

# Equivalent spellings, as pairs of a variant and the form used here.
SPELLINGS = (
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"), ("per cent", "percent"), ("organisation", "organization"), ("https", "http"),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""

_END = "END OF TERMS AND CONDITIONS"


def full_texts() -> tuple[tuple[str, str], ...]:
    """Each full licence text by SPDX name, also without its appendix and with the copyright line to fill in left out."""
    out = []
    for file in sorted(files("plaudit.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        filled = "\n".join(x for x in text.split("\n") if not x.strip().startswith(("Copyright [", "Copyright {")))
        terms = text.split(_END)[0]
        out += [(file.name.removesuffix(".txt"), t) for t in dict.fromkeys((text, filled, terms, terms + _END))]
    return tuple(out)


# Licences and short notices by SPDX name.
KNOWN_TEXTS = (
    ("MIT", _MIT),
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    *full_texts(),
)

# Parts of BSD licences that differ from holder to holder, in canonical form, and what stands for them.
_BSD = "redistributions of source code must retain"
_BSD_FORMS = (
    (r"^.{0,80}?redistribution and use in source", "redistribution and use in source"),
    (r"(met|disclaimer|distribution|contributors) (?:[1-4a-d] )?(redistributions|neither|the names?|all advertising) ", "$1 $2 "),
    (r"software developed by .{1,200}? (?=neither|the names?|[34] )(?:[34] )?", "software developed by the holder "),
    (r"(?:neither )?the names? of .{1,250}? may (?:not )?be used to endorse", "the name of the holder may not be used to endorse"),
    (r"this software is provided by .{1,200}? as is", "this software is provided by the holder as is"),
    (r"in no event shall .{1,200}? be liable", "in no event shall the holder be liable"),
)
_GNU = "free software foundation"
_GNU_ADDRESS = r" (?:59 temple place|51 franklin st|675 mass ave)[a-z0-9 ]{0,60}? usa\b"


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line; lines that hold only a copyright claim or no letters are left out."""
    t = F.lower(F.coalesce(text, F.lit("")))
    # A claim names a year or holder; "copyright notice" and the like inside a sentence stay.
    t = F.regexp_replace(t, r"(?m)^[^\p{L}\n]*(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|[0-9]|by\b)[^\n]*$", "")
    t = F.regexp_replace(t, r"[^\p{L}\p{N}\n]+", " ")
    for variant, form in SPELLINGS:
        t = F.replace(t, F.lit(variant), F.lit(form))
    return F.array_remove(F.transform(F.split(t, "\n"), lambda x: F.trim(x)), "")


def canonical_whole(lines: Column) -> Column:
    """The canonical form of a whole text, from that of its lines."""
    t = F.array_join(lines, " ")
    bsd = t
    for pattern, form in _BSD_FORMS:
        bsd = F.regexp_replace(bsd, pattern, form)
    gnu = F.trim(F.regexp_replace(F.concat(F.lit(" "), t), _GNU_ADDRESS, ""))
    return F.when(t.contains(_BSD), bsd).when(t.contains(_GNU), gnu).otherwise(t)


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_digests(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    names, texts = zip(*known)
    # From an Arrow table, whose rows reach the executors without Python workers.
    texts = docs.sparkSession.createDataFrame(pa.table({"license": names, "known_text": texts}))
    digest = _digest(canonical_whole(canonical_lines(F.col("known_text"))))
    return texts.groupBy(digest.alias("digest")).agg(F.min("license").alias("license"))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
         known: tuple[tuple[str, str], ...] = KNOWN_TEXTS) -> DataFrame:
    """One row per document: id, text_key, whole_license, line_licenses (sorted, distinct) and n_license_lines."""
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text_key"), canonical_lines(text).alias("lines"))
    # Unit 0 is the whole text and stands for the document; the others are its lines.
    units = F.concat(F.array(canonical_whole(F.col("lines"))), F.col("lines"))
    each = rows.select("id", "text_key", F.posexplode(units).alias("unit", "canonical"))
    each = each.select("id", "text_key", "unit", _digest(F.col("canonical")).alias("digest"))
    hits = each.join(broadcast_if_fits(known_digests(docs, known), F.length("digest") + F.length("license")), "digest", "left")
    hits = hits.where((F.col("unit") == 0) | F.col("license").isNotNull())
    line = F.col("unit") > 0
    return hits.select("id", "text_key", "unit", "license").distinct().groupBy("id", "text_key").agg(
        F.max(F.when(~line, F.col("license"))).alias("whole_license"),
        F.array_sort(F.collect_set(F.when(line, F.col("license")))).alias("line_licenses"),
        F.count_if(line).alias("n_license_lines"),
    )
