"""URL rules and licence sentences on rows that show each case."""

from __future__ import annotations

from cardwatch.llm.licenses import find_licenses
from cardwatch.llm.url_filter import judge_urls


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_longest_rule_of_host_and_subdomains_wins(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/es/", "block")]
    urls = ["http://a.com/en/1?x#y", "https://WWW.a.com/en/", "http://x.www.a.com/en/q", "http://a.com/de", "http://ba.com/en/",
            "http://b.net/es/1", "http://b.net/es", "http://com/", None, "", "a.com/en/", "http://a.com", "x://y://z/p"]
    found = judged(spark, urls, rules)
    assert found == {
        0: ("a.com", "/en/1", "a.com/en/", "block"),
        1: ("www.a.com", "/en/", "www.a.com/en/", "allow"),
        2: ("x.www.a.com", "/en/q", "www.a.com/en/", "allow"),
        3: ("a.com", "/de", "com/", "allow"),
        4: ("ba.com", "/en/", "com/", "allow"),
        5: ("b.net", "/es/1", "net/es/", "block"),
        6: ("b.net", "/es", None, "allow"),
        7: ("com", "/", "com/", "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
        11: ("a.com", "", None, "allow"),
        12: ("y:", "//z/p", None, "allow"),
    }


def test_no_rules_no_pages_and_repeated_rows(spark):
    assert judged(spark, ["http://a.com/"], [])[0] == ("a.com", "/", None, "allow")
    rules = spark.createDataFrame([("com", "/", "allow"), ("com", "/", "block")], "host string, path string, verdict string")
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, rules).count() == 0
    twice = spark.createDataFrame([(1, "http://a.com/")] * 2, "page_id long, url string")
    assert [r.verdict for r in judge_urls(twice, rules).collect()] == ["block", "block"]


def test_licences_by_sentences_in_order(spark):
    texts = [
        "Some text. Released under the MIT License.\nMore text.",
        "LICENSED under the  Apache License, Version 2.0. You may not use this file except in compliance with the License.",
        "Redistribution and use in source and binary\nforms, with or without modification, are permitted provided "
        "that the following conditions are met: one. May be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
        "a heading without an end\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License.",
        "Released under no licence at all.", "", None,
    ]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in rows} == {
        0: ["MIT"], 1: ["Apache-2.0"], 2: ["BSD-3-Clause", "BSD-2-Clause"], 3: ["MIT", "CC-BY-NC-4.0"], 4: [], 5: [], 6: [],
    }
    assert {r.doc_id: r.license for r in rows}[6] is None


def test_standard_notices_in_full(spark):
    gpl = """
    This program is free software%s you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation%s either version %d of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */"""
    apache = """# Copyright 2020 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    third = """
3. Neither the name of %s nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    texts = [gpl % (";", ";", 2), gpl % (":", ",", 3), mpl, apache, bsd, bsd + third % "the copyright holder",
             bsd + third % "Example Inc."]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.license for r in sorted(rows)] == [
        "GPL-2.0", "GPL-3.0", "MPL-2.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-3-Clause",
    ]
    assert sorted(rows)[3].license_sentences == ["apache-notice", "apache-comply", "apache-as-is"]


def test_wordings_of_several_sentences(spark):
    docs = spark.createDataFrame([(1, "Use it. Share it!"), (2, "Share it. Use it."), (3, "Use it.")], "id long, text string")
    rows = find_licenses(docs, sentences={"free": "Use it; share it"}, rules=[("Free", ["free"])]).collect()
    assert {r.id: (r.license_sentences, r.license) for r in rows} == {1: (["free"], "Free"), 2: ([], None), 3: ([], None)}


def licences_of(spark, texts):
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.licenses for r in sorted(rows)]


def test_gnu_family_and_short_grants(spark):
    gnu = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU %s General Public
 * License as published by the Free Software Foundation; either
 * version %s of the License, or (at your option) any later version."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted%s

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""
    kept = ", provided that the above\ncopyright notice and this permission notice appear in all copies."
    texts = {
        gnu % ("Lesser", "2.1"): ["LGPL-2.1"], gnu % ("Affero", "3"): ["AGPL-3.0"], gnu % ("Library", "2"): ["LGPL-2.0"],
        isc % kept: ["ISC"], isc % ".": ["0BSD"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy": ["Unlicense"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0"],
        """This software is provided 'as-is', without any express or implied warranty.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""": ["Zlib"],
    }
    assert licences_of(spark, list(texts)) == list(texts.values())


def test_licences_applied_by_name(spark):
    texts = {
        "// SPDX-License-Identifier: Apache-2.0\npackage a": ["Apache-2.0"],
        "# Copyright A.\n# SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)\n#\nimport a": ["MIT", "GPL-2.0"],
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.": ["Apache-2.0", "MIT"],
        """Licensed under either of

 * Apache License, Version 2.0
   (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0)
 * MIT license
   (LICENSE-MIT or http://opensource.org/licenses/MIT)

at your option.""": ["Apache-2.0", "MIT"],
        """ * This program and the accompanying materials are made
 * available under the terms of the Eclipse Public License 2.0
 * which is available at https://www.eclipse.org/legal/epl-2.0/""": ["EPL-2.0"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": ["BSL-1.0"],
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
        "This file is available under the GNU GPLv3 and the 3-Clause BSD License.": ["BSD-3-Clause", "GPL-3.0"],
        "She was released under the mitigated terms. The MIT License is short.": [],
        "SPDX-License-Identifier: see below": [],
    }
    assert licences_of(spark, list(texts)) == list(texts.values())
