"""Finding licence notices and texts in documents.

Passages and licence templates are compared by the Dice coefficient of their sets of
word pairs. Two sets whose sizes differ too much cannot reach the least score, so a
passage meets only templates of a fitting size. All steps are DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.llm.tables import read_table, stored

# Notices and texts by SPDX identifier, as their publishers word them.
LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("GPL-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b)))


def _telling_words(pairs: Sequence[str], least: float) -> set[str]:
    """Words of which a passage must hold one to score ``least`` against a template of these pairs.

    Such a passage lacks few of the pairs; of one pair more, it holds at least one. The
    pairs with the longest words are taken, as these are seldom found elsewhere.
    """
    lacking = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
    longest = sorted((max(pair.split(" "), key=len) for pair in pairs), key=lambda w: (-len(w), w))
    return set(longest[: lacking + 1])


def _runs_of_blocks(most: Column) -> Column:
    """Two or more neighbouring blocks of the text at a time, of ``most`` words together."""
    blocks = F.filter(F.split("text", r"\n[ \t\r]*\n\s*"), lambda b: b.rlike(r"[\p{L}\p{N}]"))
    # Words up to each block.
    before = F.aggregate(blocks, F.array(F.lit(0)), lambda sums, b: F.concat(sums, F.array(F.element_at(sums, -1) + F.size(_words(b)))))
    numbered = F.struct(blocks.alias("blocks"), before.alias("before"))

    def of(text: Column) -> Column:
        n = F.size(text["blocks"])
        ends = lambda i: F.filter(F.sequence(i + 2, F.least(n, i + most)), lambda j: F.get(text["before"], j) - F.get(text["before"], i) <= most)
        run = lambda i, j: F.struct(F.lit("blocks").alias("part"), F.concat_ws("\n\n", F.slice(text["blocks"], i + 1, j - i)).alias("passage"))
        return F.flatten(F.transform(F.sequence(F.lit(0), n - 2), lambda i: F.transform(ends(i), lambda j: run(i, j))))

    return F.get(F.transform(F.array(numbered), lambda text: F.when(F.size(text["blocks"]) > 1, of(text))), F.lit(0))


def scan_licenses(docs: DataFrame, licenses: Sequence[tuple[str, str]] = LICENSES, least: float = 0.8) -> DataFrame:
    """(doc_id, license, score, part, passage) for each passage that is worded like a licence.

    ``docs`` has doc_id and text; other columns are ignored. A passage is a line, a
    block between blank lines, a run of neighbouring blocks, or the whole text, as part says. Score is the Dice
    coefficient of the sets of word pairs with the closest template, ``least`` or more; of
    equally close ones the first by name counts. Case, punctuation and spacing are
    ignored. Passages with more word pairs than fit any template, counting repeats, are
    no licences. Texts that are null, empty or without a licence have no row; passages that
    repeat and repeated rows have one each.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(list(enumerate(licenses)), "template int, t struct<license: string, wording: string>")
    templates = templates.select("template", "t.license", _pairs(_words(F.col("t.wording"))).alias("wanted")).where(F.size("wanted") > 0)
    # 2 * common / (a + b) >= least needs a * least / (2 - least) <= b <= a * (2 - least) / least.
    ratio = least / (2 - least)
    size = F.size("wanted")
    fitting = templates.withColumn("n", F.explode(F.sequence(F.ceil(size * ratio - 1e-9), F.floor(size / ratio + 1e-9)))).select("n", "license", "wanted")
    most = fitting.agg(F.max("n")).first()[0] or 0
    telling = sorted(set().union(*(_telling_words(row.wanted, least) for row in templates.select("wanted").collect())))
    holds = lambda text: F.arrays_overlap(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), F.lit(telling).cast("array<string>"))

    split = lambda part, by: F.transform(F.split("text", by), lambda p: F.struct(F.lit(part).alias("part"), p.alias("passage")))
    none = F.array().cast("array<struct<part: string, passage: string>>")
    whole = F.array(F.struct(F.lit("text").alias("part"), F.col("text").alias("passage")))
    blocks = F.filter(split("block", r"\n[ \t\r]*\n\s*"), lambda p: p["passage"].contains("\n"))
    several = F.col("text").rlike(r"\n[ \t\r]*\n")
    passages = F.concat(split("line", "\n"), F.when(several, blocks).otherwise(none),
                        F.coalesce(F.when(several, _runs_of_blocks(F.lit(int(most) + 1))), none), F.when(F.col("text").contains("\n"), whole).otherwise(none))
    # Stored, so that only these few texts are cut into passages.
    likely = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).where(holds(F.col("text"))), "likely-licensed")
    found = likely.select("doc_id", F.explode(passages).alias("p")).select("doc_id", "p.*").where(holds(F.col("passage")))
    # explode() of a single value keeps Spark from computing it again wherever it is used.
    found = found.withColumn("words", F.explode(F.array(_words(F.col("passage"))))).where(F.size("words").between(2, most + 1))
    found = found.withColumn("found", F.explode(F.array(_pairs(F.col("words"))))).withColumn("n", F.size("found").cast("long"))
    common = F.size(F.array_intersect("found", "wanted"))
    # The templates are few, so no passage needs to be shuffled to meet them.
    scored = found.join(F.broadcast(fitting), "n").withColumn("score", 2 * common / (F.col("n") + F.size("wanted"))).where(F.col("score") >= least)
    key = F.struct((-F.col("score")).alias("distance"), "license")
    return (scored.groupBy("doc_id", "part", "passage").agg(F.min(key).alias("best"))
            .select("doc_id", "best.license", (-F.col("best.distance")).alias("score"), "part", "passage"))


def run_license_scan(spark: SparkSession, source: str) -> DataFrame:
    """The licence notices and texts in ``documents``."""
    return scan_licenses(read_table(spark, source, "documents"))
