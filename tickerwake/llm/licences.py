"""Licence notices in texts, by the Dice coefficient over distinct word bigrams.

A text is one sequence of words.  Each template is compared with windows of its
own length, wherever one of its bigrams occurs, and with whole lines and
paragraphs, which may be shorter or longer.  Two sets of a and b bigrams have a
coefficient of at most 2 * a / (a + b) if a is the smaller, so a similar passage
has a certain share of a template's bigrams.  Texts that lack it are passed over,
most of them because they have none of the few bigrams one of which must occur.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Usual one-sentence notices of common public licences, with their SPDX names.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This project is licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
]

# Notices that stand at the top of source files.
FILE_HEADERS = [
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]
# The GNU licences share one header, in which the version, later versions and the address differ.
_GNU = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
_GNU_VERSIONS = ["either version {} of the License, or (at your option) any later version", "version {} of the License"]
_GNU_ADDRESSES = [
    "If not, see <https://www.gnu.org/licenses/>.",
    "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
]
FILE_HEADERS += [
    (
        licence,
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
        f"Software Foundation, {versions.format(version)}. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"{name} for more details. You should have received a copy of the {name} along with this program. {address}",
    )
    for (licence, name, version), versions, address in product(_GNU, _GNU_VERSIONS, _GNU_ADDRESSES)
]
_TEXTS = Path(__file__).with_name("licence_texts")  # whole licences, each named by its SPDX name

_WORD = r"[\p{L}\p{M}\p{N}]"
_SLOTS = 64  # of the hash table of a template's bigrams


def notice_templates(spark: SparkSession) -> DataFrame:
    """``licence, notice``: one-sentence notices, file headers and whole licences."""
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(_TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + FILE_HEADERS + texts, "licence string, notice string")


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters, their marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD}+"), F.lit(0))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def _bigrams(words: Column, pair: Callable[[Column, Column], Column] = lambda a, b: F.xxhash64(a, b)) -> Column:
    """A number for each word and the next."""
    return _let(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), pair))


def _slot(bigram: Column) -> Column:
    return F.pmod(bigram, F.lit(_SLOTS)).cast("int")


def _known(templates: DataFrame, threshold: float) -> DataFrame:
    """One row: all ``templates``, and ``signs``, of which every text with a similar passage has one.

    A passage lacks at most ``size - least`` bigrams of its template, so one more
    than that are enough as signs.  The longest are taken, as they are rarest.
    """
    words = normalised_words(F.col("notice"))
    pairs = F.array_distinct(_bigrams(words, lambda a, b: F.struct((-F.length(a) - F.length(b)).alias("less"), F.xxhash64(a, b).alias("pair"))))
    sized = templates.dropna().distinct().where(F.size(words) > 1).select("licence", (F.size(words) - 1).alias("length"), F.array_sort(pairs).alias("pairs"))
    # The margin keeps rounding from excluding passages exactly on the threshold.
    least = F.ceil(F.size("pairs") * threshold / (2 - threshold) - 1e-6).cast("int")
    table = _let(F.col("pairs.pair"), lambda pairs: F.transform(
        F.sequence(F.lit(0), F.lit(_SLOTS - 1)), lambda slot: F.filter(pairs, lambda pair: _slot(pair) == slot)
    ))
    each = sized.select("licence", "length", F.col("pairs.pair").alias("bigrams"), least.alias("least"), table.alias("table"))
    signs = F.slice("bigrams", 1, F.size("bigrams") - F.col("least") + 1)
    return each.agg(
        F.array_sort(F.collect_list(F.struct("licence", "length", "bigrams", "least", "table"))).alias("templates"),
        F.array_distinct(F.flatten(F.collect_list(signs))).alias("signs"),
    )


def _parts(tokens: Column, end: str) -> Column:
    """``start, length`` in bigrams of the parts of a text whose last words are followed by ``end``."""
    last = F.size(tokens) - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | F.get(tokens, i).rlike(end))
    return _let(ends, lambda e: F.transform(e, lambda at, i: _let(
        F.when(i > 0, F.get(e, i - 1) + 1).otherwise(0), lambda start: F.struct(start.alias("start"), (at - start).alias("length"))
    )))


def _windows(bigrams: Column, template: Column) -> Column:
    """``start, length`` of windows as long as the template that begin with a bigram of it, and of the last window.

    Windows with too few bigrams of the template, counting repeated ones, are left out.
    """
    last = F.greatest(F.size(bigrams) - template["length"], F.lit(0))
    known = lambda bigram: F.array_contains(F.get(template["table"], _slot(bigram)), bigram)
    met = F.filter(F.sequence(F.lit(0), F.size(bigrams) - 1), lambda i: known(F.get(bigrams, i)))
    dense = _let(met, lambda m: F.filter(m, lambda at, i: (at < last) & (F.get(m, i + template["least"] - 1) < at + template["length"])))
    return F.transform(F.concat(dense, F.array(last)), lambda at: F.struct(at.alias("start"), template["length"].alias("length")))


def _similar(bigrams: Column, passages: Column, template: Column, threshold: float) -> Column:
    """The passages at or above ``threshold``, by how much they are, which counts more the larger they are."""

    def scored(passage: Column) -> Column:
        own = F.array_distinct(F.slice(bigrams, passage["start"] + 1, passage["length"]))
        return _let(own, lambda o: _let(F.size(o) + F.size(template["bigrams"]), lambda both: _let(
            2 * F.size(F.array_intersect(o, template["bigrams"])) / both,
            lambda similarity: F.struct(
                (both * (threshold - similarity)).alias("less"), (-similarity).alias("dissimilar"), template["licence"].alias("licence"),
                passage["start"].alias("start"), F.least(passage["start"] + passage["length"], F.size(bigrams)).alias("end"),
            ),
        )))

    return F.filter(F.transform(passages, scored), lambda found: -found["dissimilar"] >= threshold)


def _apart(found: Column) -> Column:
    """The best passages that have no word in common."""
    none = F.filter(found, lambda _: F.lit(False))
    meets = lambda one, other: (one["start"] <= other["end"]) & (other["start"] <= one["end"])
    add = lambda kept, one: F.when(F.exists(kept, lambda other: meets(one, other)), kept).otherwise(F.concat(kept, F.array(one)))
    return F.aggregate(F.array_sort(found), none, add)


def _notices(text: Column, templates: Column, threshold: float) -> Column:
    """``licence, similarity, passage`` of each notice in a text."""
    tokens = F.regexp_extract_all(text, F.lit(f"{_WORD}+[^{_WORD[1:-1]}]*"), F.lit(0))

    def passage(tokens: Column, one: Column) -> Column:
        words = F.array_join(F.slice(tokens, one["start"] + 1, one["end"] - one["start"] + 1), "")
        return F.regexp_extract(words, rf"(?s)^.*{_WORD}\S*", 0)

    def among(bigrams: Column, near: Column) -> Column:
        def found(tokens: Column) -> Column:
            parts = F.filter(F.concat(_parts(tokens, r"\R"), _parts(tokens, r"\R\s*\R")), lambda part: part["length"] > 0)
            similar = _let(F.array_distinct(parts), lambda p: F.flatten(F.transform(
                near, lambda t: _similar(bigrams, F.array_union(_windows(bigrams, t), F.filter(p, lambda part: part["length"] >= t["least"])), t, threshold)
            )))
            return F.transform(_let(similar, _apart), lambda one: F.struct(
                one["licence"].alias("licence"), (-one["dissimilar"]).alias("similarity"), passage(tokens, one).alias("passage")
            ))

        return F.when(F.size(near) > 0, _let(tokens, found))

    enough = lambda bigrams: F.filter(templates, lambda t: F.size(F.array_intersect(t["bigrams"], bigrams)) >= t["least"])
    return _let(_bigrams(normalised_words(text)), lambda bigrams: _let(enough(bigrams), lambda near: among(bigrams, near)))


def find_licences(documents: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``key, licence, similarity, passage`` for rows ``key, text`` that hold a licence notice.

    A passage is a run of as many words as the template has, wherever it begins,
    or a line, or a paragraph between blank lines.  Of passages that overlap, the
    one that exceeds ``threshold`` the most stays, weighted by size, so that a long
    text goes before a notice it quotes; the first by name of equals.  A passage
    that a text repeats is reported once.  Passages or templates of fewer than two
    words match nothing.  A null or empty text has no passages.
    """
    known = F.broadcast(_known(templates, threshold))
    signs = F.array_intersect(_bigrams(normalised_words(F.col("text"))), F.col("signs"))
    met = documents.select("key", "text").join(known, F.size(signs) > 0)
    return met.select("key", F.inline(_notices(F.col("text"), F.col("templates"), threshold))).distinct()
