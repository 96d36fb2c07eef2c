"""Licence notices in texts, found by MinHash bands over text windows and confirmed by shingle containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved
from tidewater.session import work_dir

SHINGLE = 5
#: Share of a notice's shingles that a text must hold.
CONTAINED = 0.75
#: Shingles in a window over long notices, and the step between windows.
WINDOW = 12
STEP = 6
#: One-register bands: two windows with Jaccard similarity 0.75 share one with probability 1 - 0.25 ** 8, over 0.9999.
BANDS = [0, 0x1B873593CC9E2D51, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85, 0x4CF5AD432745937F, 0x52DCE729DA3E39CB, 0x62A9D9ED799705F5, 0x7FB5D329728EA185]

# Notices as their publishers word them, by SPDX identifier; several wordings of one licence are separate entries.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
                 "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
                     "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                     "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                     "in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
                     "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                     "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                     "in the documentation and/or other materials provided with the distribution. "
                     "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
                     "this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EUPL-1.2", "Licensed under the EUPL, Version 1.2"),
    ("Artistic-2.0", "under the terms of the Artistic License 2.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.")
      for version, scope in (("4.0", "International"), ("3.0", "Unported"))
      for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))],
    *[(f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for version in ("4.0", "3.0") for short in ("BY", "BY-ND", "BY-NC-SA", "BY-NC-ND")],
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("LicenseRef-All-rights-reserved", "All rights reserved."),
]


def once(value: Column) -> Column:
    """The value as a generated column: filters and lambdas over it don't compute it again."""
    return F.explode(F.array(value))


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and line breaks separate them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer."""
    n = F.size(words)
    return F.when(n >= size, F.transform(F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
                  ).otherwise(F.array().cast("array<bigint>"))


def window_keys(hashes: Column, step: int) -> Column:
    """The band values of all windows of ``WINDOW`` shingles, every ``step`` and at the end."""
    last = F.size(hashes) - WINDOW
    starts = F.when(last >= 0, F.array_union(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step)), F.array(last))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, lambda s: F.array(*[
        F.xxhash64(F.lit(b), F.array_min(F.transform(F.slice(hashes, s + 1, WINDOW), lambda h, seed=seed: h.bitwiseXOR(F.lit(seed))))) for b, seed in enumerate(BANDS)])))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence it states: id, license, containment, word.

    ``containment`` is the share (0.75 or more) of the notice's five-word
    shingles that the text holds, the first at word number ``word``.
    Of licences whose notices share wording, the one that accounts for more of
    the text counts: what it holds of the others is not reported.
    Notices of fewer than five words count as one shingle.  Texts are read
    whole.  Null and empty texts state nothing; rows that repeat are searched
    each; ids may be null.

    Short notices are one window each, looked up by their shingles; long ones
    are found by the MinHash bands of overlapping windows.  The notices are a
    parameter of a few entries, which is broadcast.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "notice int, license string, notice_text string")
    listed = listed.withColumn("words", words(F.col("notice_text"))).withColumn("size", F.least(F.size("words"), F.lit(SHINGLE))).filter("size > 0")
    sizes = sorted(r["size"] for r in listed.select("size").distinct().collect())
    own = F.coalesce(*[F.when(F.col("size") == n, shingles(F.col("words"), n)) for n in sizes])
    listed = listed.select("notice", "license", "size", own.alias("own"))
    keyed = listed.withColumn("key", F.explode(F.when(F.size("own") < WINDOW + STEP, F.col("own")).otherwise(window_keys(F.col("own"), 1))))
    keys = sorted({r["key"] for r in keyed.select("key").collect()})

    texts = docs.select(F.col(id_col).alias("id"), once(words(F.col(text_col).cast("string"))).alias("words"))
    hashed = texts.select("id", once(F.struct(*[shingles(F.col("words"), n).alias(f"of_{n}") for n in sizes])).alias("h")).select("id", "h.*")
    looked_up = [*[F.col(f"of_{n}") for n in sizes], window_keys(F.col(f"of_{sizes[-1]}"), STEP)]
    seen = F.array_intersect(F.concat(*looked_up), F.array(*[F.lit(k) for k in keys]))
    candidates = saved(hashed.select("*", once(seen).alias("seen")).filter(F.size("seen") > 0).withColumn("row", F.monotonically_increasing_id()),
                       f"{work_dir(spark, 'licenses')}/candidates")

    pairs = candidates.select("row", F.explode("seen").alias("key")).join(F.broadcast(keyed.select("key", "notice")), "key").select("row", "notice").distinct()
    hashes = F.coalesce(*[F.when(F.col("size") == n, F.col(f"of_{n}")) for n in sizes])
    found = (pairs.join(F.broadcast(listed), "notice").join(candidates, "row").withColumn("hashes", hashes)
             .withColumn("held", F.array_intersect("own", "hashes"))
             .withColumn("containment", F.size("held") / F.size(F.array_distinct("own"))).filter(F.col("containment") >= CONTAINED)
             .withColumn("word", F.array_min(F.filter(F.transform("own", lambda h: F.array_position("hashes", h)), lambda at: at > 0)) - 1))
    matches = found.groupBy("row").agg(F.first("id").alias("id"), F.collect_list(F.struct("license", "containment", "word", "held")).alias("all"))  # one per notice at most

    def part_of(match: Column, other: Column) -> Column:
        more = F.size(other["held"]) - F.size(match["held"])
        return ((match["license"] != other["license"]) & (F.size(F.array_except(match["held"], other["held"])) == 0)
                & ((more > 0) | ((more == 0) & (other["containment"] > match["containment"]))))

    own_place = F.filter("all", lambda match: ~F.exists("all", lambda other: part_of(match, other)))
    found = matches.select("row", "id", F.inline(own_place))
    return (found.groupBy("row", "license").agg(F.first("id").alias(id_col), F.max("containment").alias("containment"), F.min("word").alias("word"))
            .select(id_col, "license", "containment", "word"))
