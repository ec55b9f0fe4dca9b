"""Versions of one licence are told apart."""

from kerbside.llm.licenses import find_licenses

GPL = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
       "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


def test_versions(spark):
    texts = {1: GPL.format(2), 2: GPL.format(3), 3: "Licensed under the GNU General Public License, version 2.",
             4: "Licensed under the GNU General Public License, version 3.", 5: "Licensed under the Apache License, Version 2.0",
             6: "Licensed under the Apache License, Version 1.1"}
    found = find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(1, "GPL-2.0"), (2, "GPL-3.0"), (3, "GPL-2.0"), (4, "GPL-3.0"), (5, "Apache-2.0")}
