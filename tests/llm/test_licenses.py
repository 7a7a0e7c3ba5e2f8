import random

from stockwright.llm import queries
from stockwright.llm.license_rules import LicenseRule
from stockwright.llm.licenses import find_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_text,
)

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that"
    " the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list and the disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright\n *    notice in the documentation.",
    "3. Neither the name of Acme Inc. nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without permission.",
]
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.

The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS"."""
GPL = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation{} either version {} of the License, or any later one."""


def test_detects_license_notices(spark):
    cases = {
        "Copyright 2020 Acme. All rights reserved.\n"
        + "\n * ".join(BSD): (["BSD-3-Clause"], "permissive"),
        "\n".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
        "\n".join(BSD + BSD[:3]): (["BSD-2-Clause", "BSD-3-Clause"], "permissive"),
        "\n".join([BSD[0], BSD[2], BSD[1]]): (["unknown"], "unknown"),
        MIT: (["MIT"], "permissive"),
        GPL.format(";", 2): (["GPL-2.0"], "copyleft"),
        GPL.format(",", 3): (["GPL-3.0"], "copyleft"),
        "// SPDX-License-Identifier: MIT\nint main() {}": (["MIT"], "permissive"),
        "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
            ["MPL-2.0"],
            "weak_copyleft",
        ),
        "LICENCED under the Apache Licence 2.0\nText is available under CC BY-NC-SA 4.0": (
            ["Apache-2.0", "CC-BY-NC-SA"],
            "non_commercial",
        ),
        "Licensed under a Creative Commons Attribution 4.0 International License.": (
            ["CC-BY"],
            "permissive",
        ),
        "Licensed under the Acme Terms.": (["unknown"], "unknown"),
        "All rights reserved.": (["all-rights-reserved"], "proprietary"),
        "This is not licensed under the MIT License. She studied at MIT and has a driving licence.": (
            [],
            None,
        ),
        f"{generate_text(random.Random(1), 300_000)}\nReleased under the MIT License.": (
            ["MIT"],
            "permissive",
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
    }
    rows = collect_sorted_by_id(find_licenses(create_documents_df(spark, list(cases))))
    assert [(row.licenses, row.license_category) for row in rows] == list(
        cases.values()
    )
    assert rows[4].license_sentences == ["mit_permission", "mit_condition", "as_is"]


def test_supports_custom_sentences_and_rules(spark):
    sentences = {"open": "you may copy", "credit": "you must name us"}
    rules = [LicenseRule("Acme", "permissive", "open credit")]
    docs = create_documents_df(
        spark,
        ["You may copy. Enjoy. You must name us.", "You must name us. You may copy."],
    )
    assert [
        row.licenses
        for row in collect_sorted_by_id(find_licenses(docs, sentences, rules, ["you"]))
    ] == [["Acme"], []]


def test_license_scan_detects_corpus_notices(spark, corpus_dir, corpus):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT License",
    }
    rows = collect_sorted_by_id(queries.license_scan(spark, corpus_dir))
    for row, text in zip(rows, corpus["text"], strict=True):
        assert {name for name, notice in notices.items() if notice in text} <= set(
            row.licenses.split(",")
        )
        assert (
            not row.n_licenses or "licen" in text.lower() or "reserved" in text.lower()
        )
    assert notices.keys() <= {row.licenses for row in rows}
