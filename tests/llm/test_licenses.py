"""The modified license texts in this module are synthetic test data."""

import random
import tracemalloc
from pathlib import Path

import pytest

from reelsync.llm import queries
from reelsync.llm.license_texts import LICENSE_CUE_PATTERN, TEMPLATES, LicenseTemplate
from reelsync.llm.licenses import MIN_SIMILARITY, LicenseScanner, with_licenses
from tests.llm.corpora import LONG_TEXT, collect_ordered_by_id, generate_text, texts

LICENSE_TEXTS = {template.license: template.text for template in reversed(TEMPLATES)}
MIT = LICENSE_TEXTS["MIT"]
SAMPLE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def scan(text: str) -> list[tuple]:
    """Return (license, similarity, differences) for each notice in the text."""
    return [
        (finding[0], round(finding[5], 2), finding[6])
        for finding in LicenseScanner(
            TEMPLATES, LICENSE_CUE_PATTERN, MIN_SIMILARITY
        ).scan(text)
    ]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_identifies_each_template_regardless_of_formatting(template):
    commented = "\n".join(f" * {word}" for word in template.text.upper().split())
    for text in (
        template.text,
        f"{generate_text(1, 500)} {template.text} {generate_text(2, 500)}",
        commented,
    ):
        assert scan(text) == [(template.license, 1, [])]


def test_reports_modified_wording():
    modified_text = (
        MIT.replace("sublicense, ", "")
        .replace("free of", "for a")
        .replace("so, subject", "so for good, subject")
    )
    assert scan(modified_text) == [
        ("modified", 0.96, [("free of", "for a"), ("sublicense", ""), ("", "for good")])
    ]


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving licence and had no permission to park; all seats were reserved.",
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 1.1.",
        "the GNU General Public License, version 4",
        MIT[: len(MIT) // 2],
    ],
)
def test_rejects_near_misses(text):
    assert scan(text) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (MIT + "Commercial use is strictly forbidden.", ["modified"]),
        ("Commercial use is strictly forbidden." + MIT, ["modified"]),
        (MIT.replace("conditions:", "conditions: Ask us first."), ["modified"]),
        (MIT.replace("hereby granted", "hereby NOT granted"), ["modified"]),
        (MIT.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "THE ACME COMPANY"), ["MIT"]),
        (
            MIT.replace("THE AUTHORS OR\nCOPYRIGHT HOLDERS", "ANYONE EXCEPT ACME"),
            ["modified"],
        ),
        ("This file is not released under the MIT License.", ["modified"]),
        ("It is not finished. Released under the MIT Licence.", ["MIT"]),
        (
            LICENSE_TEXTS["BSD-3-Clause"]
            .replace("<the copyright holder>", "Acme Ltd")
            .replace("[2.]", "*"),
            ["BSD-3-Clause"],
        ),
        (
            LICENSE_TEXTS["BSD-2-Clause"]
            + "3. All advertising materials must name us.",
            ["modified"],
        ),
        (LICENSE_TEXTS["GPL-2.0"].replace("GNU", "GNU Lesser"), ["LGPL-2.0"]),
        (LICENSE_TEXTS["GPL-2.0"].replace("2 [of the License]", "1"), ["GPL-1.0"]),
        (LICENSE_TEXTS["GPL-2.0"].replace("version 2", "version 4"), ["unknown"]),
        (LICENSE_TEXTS["GPL-2.0"].replace("GNU", "GNU Affero"), ["unknown"]),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
        ("Apache License v2.0", ["Apache-2.0"]),
        ("under the GNU General Public License v3.0", ["GPL-3.0"]),
        ("Licensed under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
        ("All rights reserved. Copying is prohibited.", ["All-Rights-Reserved"]),
        (
            "Under the MIT License; art: Creative Commons Attribution-NonCommercial 4.0.",
            ["MIT", "CC-BY-NC-4.0"],
        ),
        ("// SPDX-License-Identifier: MIT\nOR else", ["MIT"]),
        (
            "/* SPDX-License-Identifier: (GPL-2.0-or-later OR apache-2.0) */",
            ["GPL-2.0", "Apache-2.0"],
        ),
        (
            "SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note AND MIT-0.",
            ["modified", "unknown"],
        ),
    ],
    ids=lambda value: " ".join(value) if isinstance(value, list) else "",
)
def test_classifies_license_by_wording_differences(text, expected):
    assert [name for name, *_ in scan(text)] == expected


@pytest.mark.parametrize(
    "name",
    [
        "GPL-1",
        "GPL-2",
        "GPL-3",
        "LGPL-2",
        "LGPL-2.1",
        "LGPL-3",
        "GFDL-1.3",
        "Apache-2.0",
    ],
)
def test_identifies_system_license_files(name):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("This system has no copy of the licence.")
    assert {license_id for license_id, *_ in scan(path.read_text())} == {
        name if "." in name else f"{name}.0"
    }


class BruteForceMatcher(LicenseScanner):
    """Reference scanner that skips prefiltering and aligns every template with the whole text."""

    def _candidate_blocks(self, cues):
        return [(0, 10**9)]

    def _leaders(self, block):
        return [(wording, 0.0) for wording in self._wordings]


def test_cue_and_compression_prefilters_match_brute_force():
    rng = random.Random(1)
    scanners = [
        scanner_cls(TEMPLATES, LICENSE_CUE_PATTERN, MIN_SIMILARITY)
        for scanner_cls in (LicenseScanner, BruteForceMatcher)
    ]
    for seed, template in enumerate(TEMPLATES * 3):
        words = template.text.split()
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = rng.choices(
                ["not", "other"], k=rng.randrange(2)
            )
        text = f"{generate_text(seed, rng.randrange(300))} {' '.join(words)}. {generate_text(-seed, rng.randrange(300))}"
        filtered, unfiltered = (
            [(*finding[:3], finding.similarity) for finding in scanner.scan(text)]
            for scanner in scanners
        )
        assert filtered == unfiltered


def test_matches_full_notice_across_block_boundaries():
    for gap in range(150, 400, 10):
        assert scan(
            f"licence {generate_text(1, gap)} {LICENSE_TEXTS['Apache-2.0']}"
        ) == [("Apache-2.0", 1, [])]


def test_finds_each_consecutive_notice_exactly_once():
    assert [name for name, *_ in scan(f"{MIT} All rights reserved. " * 8)] == [
        "MIT",
        "All-Rights-Reserved",
    ] * 8


def test_reports_code_point_offsets_for_notice_at_end_of_long_text(spark):
    text = f"😀 {LONG_TEXT} © All rights reserved."
    ((finding,),) = collect_ordered_by_id(
        with_licenses(texts(spark, [text])), "licenses"
    )
    assert text[finding["start"] : finding["end"]] == "All rights reserved"
    assert finding["rank"] == 1 and finding["gain"] > 0.5


def test_peak_memory_is_a_small_multiple_of_text_size():
    text = f"{LONG_TEXT} All rights reserved."
    tracemalloc.start()
    try:
        assert scan(text) == [("All-Rights-Reserved", 1, [])]
        assert tracemalloc.get_traced_memory()[1] < 6 * len(text)
    finally:
        tracemalloc.stop()


def test_custom_templates_require_a_cue_and_ties_resolve_to_first(spark):
    docs = texts(spark, ["For internal eyes only!"])
    tied_templates = [LicenseTemplate(name, "for internal eyes only") for name in "BA"]
    with pytest.raises(ValueError, match="No cue"):
        with_licenses(docs, tied_templates)
    assert with_licenses(docs, tied_templates, cues="internal").select(
        "licenses.license"
    ).collect() == [(["B"],)]


def test_query_finds_exactly_the_sample_notices(spark, sample_dir, sample_documents):
    actual = dict(
        queries.license_notices(spark, sample_dir)
        .select("doc_id", "license_ids")
        .collect()
    )
    assert actual == {
        doc_id: sorted(
            name
            for notice, name in SAMPLE_NOTICES.items()
            if notice in document["text"]
        )
        for doc_id, document in sample_documents.items()
    }
