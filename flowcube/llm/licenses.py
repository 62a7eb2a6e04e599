"""Licence scan: find documents that are a known licence as a whole, whatever their typography.

A text's canonical form has lower-case words only: copyright notices, punctuation and layout are
gone, and words with several spellings have one. Two texts with the same canonical form have the
same digest, so a hash join with the digests of known licences finds them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcube.llm.store import table

# Spellings that mean the same word in a licence, each with the one that stands for all.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "favour": "favor",
    "honour": "honor",
    "copyright owner": "copyright holder",
    "https": "http",
}

# Clauses of BSD licences that name the holder, before and after the name.
PARTIES = (
    r"(neither the name|this software is provided by|in no event shall)s? (?:\S+ ){1,20}?"
    r"(nor the names of|as is and any express|be liable for any direct)"
)

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# The complete texts of short licences, by identifier, without their copyright notices.
LICENSES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the
following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be
misrepresented as being the original software. 3. This notice may not be removed or altered from any source
distribution.""",
    "BSD-2-Clause": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER,
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
}

# The lines that usually head these texts, by identifier.
TITLES = {
    "MIT": ["MIT", "MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "This software is released under the MIT license:"],
    "ISC": ["ISC", "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["0BSD", "BSD Zero Clause License", "BSD Zero Clause License (0BSD)", "Zero-Clause BSD", "Zero-Clause BSD License"],
    "Zlib": ["zlib", "zlib License", "The zlib License", "The zlib/libpng License"],
    "BSD-2-Clause": ["BSD License", "The BSD License", "BSD-2-Clause", "BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD License", "The BSD License", "BSD-3-Clause", "BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License"],
}

# Canonical digests of long licences, by identifier: the whole text first, then other usual forms of it.
DIGESTS = {
    "Apache-2.0": [
        "6074c3536c43b739207170b87d1681477d0f07374ed3d862ba461334cce848e3",
        "036b5ff6d47b44974c624da95e5bf0ac7ddfe5030e41dfa7ff8ac0c1daa9f32b",  # appendix with a name filled in
        "f70a2718f78121f2da77cd6afbffffbd668d7c1fd36c85a3ef121e83cb5f48fe",  # no appendix
        "e7c5260ee7e187aa32deaf9fe84733b5dbe1dd1f3c36f232c49799c716b73570",  # no appendix, no letters in its list
        "6aa661403864282a4d084f1551e8149a5f1a7b5e8b05b6db8e1a8a28d0badc64",  # up to the last clause
        "f3bf0a7a66bc1f8c8895bdc76ed05c769d7102e3da0097513111c86bf44accce",  # appendix without the notice
    ],
    "Artistic-1.0-Perl": [
        "e963bc30f4d3c45f45030c34409ee37315564625649c1394e32bb5ddd99e01b2",
    ],
    "CC0-1.0": [
        "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    ],
    "GFDL-1.2": [
        "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60",
    ],
    "GFDL-1.3": [
        "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826",
    ],
    "GPL-1.0": [
        "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224",
    ],
    "GPL-2.0": [
        "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821",
        "724c8299687866f11de217ce9f08e16805bc84b71e66d8c4ea1307d371e33a4f",  # with web addresses
        "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34",  # without the appendix
        "71f3bc98cacf711b6e2ff997b37641e59cc5bf623e7c0f0e8343aed2626f4ec9",  # without the appendix, with web addresses
    ],
    "GPL-3.0": [
        "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a",
        "9faf4f9b13ca844eeee37346a77dec74f558096ac2b418782a99c8afe4c772da",  # with a newer address
        "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636",  # without the appendix
    ],
    "LGPL-2.0": [
        "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908",
    ],
    "LGPL-2.1": [
        "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891",
        "5db6a0cf025514ea4a904dd0c2731b3a48aec5259d5f1ec782685806040d7b6a",  # with web addresses
        "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4",  # without the appendix
        "e8569a0bd486071c6889615f7a331a9c15914f9f684e92e729d2b90d5bed08f9",  # without the appendix, with web addresses
    ],
    "LGPL-3.0": [
        "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be",
    ],
    "MPL-1.1": [
        "a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b",
    ],
    "MPL-2.0": [
        "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
    ],
}


def canonical(text: Column) -> Column:
    """Lower-case words joined by single blanks, without copyright notices. Non-ASCII letters stay as they are.

    A copyright notice is a line that begins, after marks and blanks, with "copyright" and a year, a
    sign or "by", or with the sign itself. The holder's name is also left out of the clauses of BSD licences.
    """
    notice = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright[ \t]*(?:\(c\)|©|by\b|\d{4})|\(c\)[ \t]*(?:copyright|\d{4})|©)[^\n]*$|^[ \t]*all rights reserved\.?[ \t]*$"
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, notice, " ")), r"[^\p{L}\p{N}]+", " ")
    out = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    for other, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.regexp_replace(F.trim(out), PARTIES, "$1 $2")


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row for each row of `docs` (doc_id, text): its canonical digest and the licence that it is, if any.

    `licenses` (license_id, text) holds complete licences; where text is NULL, a further column
    `digest` may hold the canonical digest instead. If several have one canonical form,
    the first id by name stands for all. Texts that are NULL, empty or without words are no
    licence and have no digest; nor do such rows of `licenses` count. Repeated rows are looked up
    each for itself, and further columns are ignored.
    """
    digest = F.when(F.col("canonical") != "", F.sha2("canonical", 256)).alias("digest")
    given = F.col("digest") if "digest" in licenses.columns else F.lit(None).cast("string")
    known = licenses.select("license_id", canonical(F.col("text")).alias("canonical"), given.alias("given"))
    known = known.select("license_id", F.when(F.col("canonical").isNull(), F.col("given")).otherwise(digest).alias("digest"))
    known = known.filter("digest is not null").groupBy("digest").agg(F.min("license_id").alias("license_id"))
    found = docs.select("doc_id", canonical(F.col("text")).alias("canonical")).select("doc_id", digest)
    return found.join(known, "digest", "left").select(
        "doc_id", "digest", "license_id", F.col("license_id").isNotNull().alias("is_license")
    )


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences of this module as a table (license_id, text, digest).

    Texts come without a title and with each usual one, their lists with and without numbers.
    """
    strings = lambda values: F.array(*map(F.lit, values))
    rows = [
        F.struct(F.lit(name).alias("license_id"), strings(["", *TITLES.get(name, [])]).alias("titles"), strings(sorted({text, re.sub(r"(?<!\S)\d\. ", "", text)})).alias("texts"))
        for name, text in LICENSES.items()
    ]
    whole = spark.range(1).select(F.inline(F.array(*rows))).select("license_id", F.explode("titles").alias("title"), "texts")
    whole = whole.select("license_id", "title", F.explode("texts").alias("text")).select("license_id", F.concat_ws("\n", "title", "text").alias("text"), F.lit(None).cast("string").alias("digest"))
    long = [F.struct(F.lit(name).alias("license_id"), F.lit(None).cast("string").alias("text"), F.lit(d).alias("digest")) for name, digests in DIGESTS.items() for d in digests]
    return whole.union(spark.range(1).select(F.inline(F.array(*long))))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are a licence text or notice as a whole."""
    return scan_licenses(table(spark, tables, "documents"), known_licenses(spark))
