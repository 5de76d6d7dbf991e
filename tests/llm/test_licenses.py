"""Test license detection against a brute-force comparison of passages and templates."""

import random
import textwrap
from itertools import pairwise

from eventlake.llm.license_templates import LicenseTemplate, build_standard_templates
from eventlake.llm.licenses import find_licenses, scan_licenses
from tests.building import rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text


def build_license_text(name: str, *paragraph_starts: str) -> str:
    text = max(
        (
            template.text
            for template in build_standard_templates()
            if template.license == name
        ),
        key=len,
    )
    text = " ".join(text.split())
    for start in paragraph_starts:
        text = text.replace(f" {start}", f"\n\n{start}")
    return text


def dice_coefficient(text: str, template: LicenseTemplate) -> float:
    text_bigrams = set(pairwise(text.split()))
    template_bigrams = set(pairwise(template.text.split()))
    return (
        2
        * len(text_bigrams & template_bigrams)
        / (len(text_bigrams) + len(template_bigrams))
        if text_bigrams
        else 0
    )


def reference_license_matches(
    entries: list[tuple], templates: list[LicenseTemplate]
) -> list[tuple]:
    """Match the full text and every sliding window. Assumes single-line texts with at most one notice."""
    expected = []
    for doc_id, text in entries:
        for template in templates:
            words, size = text.split(), len(template.text.split())
            windows = (
                " ".join(words[start : start + size])
                for start in range(len(words) - size + 1)
            )
            best_match = max(
                ((dice_coefficient(window, template), window) for window in windows),
                default=(0, ""),
            )
            scores = {(dice_coefficient(text, template), text), best_match}
            expected += [
                (doc_id, template.license, dice) for dice, _ in scores if dice >= 0.8
            ]
    return sorted(expected)


def test_detects_embedded_notices_and_line_wrapped_licenses(spark):
    mit = max(
        (
            template.text
            for template in build_standard_templates()
            if template.license == "MIT"
        ),
        key=len,
    )
    comment = textwrap.indent(textwrap.fill(" ".join(mit.split()), 50), " * ")
    notices = {
        f"\n{comment}\n *": ["MIT"],
        "LICENCED under the Apache Licence -- version 2.0": ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "Mine. All rights reserved.\nSPDX-License-Identifier: MIT": [
            "MIT",
            "all-rights-reserved",
        ],
        "Not all rights reserved for kings were released under the new law.": [],
        "Released under the Invented License.": [],
    }
    entries = [
        (n, f"{generate_text(n, 3000)}\n{text}\n{generate_text(n, 50)}")
        for n, text in enumerate(notices)
    ]
    actual = rows(scan_licenses(documents(spark, entries + make_edge_case_rows())))
    assert len(actual) == len(entries + make_edge_case_rows())
    assert [row[-1] for row in actual[1:8]] == list(notices.values())
    assert actual[5][1:4] == ("all-rights-reserved", "proprietary", 1.0)
    assert all(
        row[1:] == (None, None, None, None, []) for row in actual[:1] + actual[8:]
    )


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{n}", "permissive", generate_text(n, n))
        for n in (0, 1, 2, 3, 7, 10, 31, 90)
    ]
    entries = []
    for doc_id in range(400):
        words = rng.choice(templates).text.split()
        num_removed, num_added = (
            rng.choice([0, rng.randint(0, len(words) // 2 + 1)]) for _ in range(2)
        )
        entries.append(
            (
                doc_id,
                " ".join(
                    [*words[num_removed:], generate_text(100 + doc_id, num_added)]
                ),
            )
        )
    expected = reference_license_matches(entries, templates)
    matches_df = find_licenses(documents(spark, entries), templates)
    assert rows(matches_df, "doc_id", "license", "dice") == expected
    assert any(dice == 0.8 for *_, dice in expected)


def test_detects_licenses_across_paragraphs_and_within_sentences(spark):
    mit = build_license_text("MIT", "The above", "THE SOFTWARE IS")
    bsd = build_license_text("BSD-3-Clause", "1.", "2.", "3.", "THIS SOFTWARE IS")
    gpl = "released under the GNU General Public License, version 2"
    # Synthetic notices with a fictional copyright holder.
    notices = [
        ("\n\n", mit, "MIT"),
        ("\n\n", bsd, "BSD-3-Clause"),
        (
            "\n\n",
            build_license_text("BSD-2-Clause", "1.", "2.", "THIS SOFTWARE IS"),
            "BSD-2-Clause",
        ),
        ("This project is ", "licensed under the MIT License.", "MIT"),
        ("Copyright 2020 Acme Inc, ", "all rights reserved.", "all-rights-reserved"),
        ("İ 👍 Acme has ", "ALL rights reserved", "all-rights-reserved"),
        ("It was ", gpl, "GPL-2.0"),
    ]
    entries = [
        (n, f"{generate_text(n, 500)}. {prefix}{passage} {generate_text(n, 500)}")
        for n, (prefix, passage, _) in enumerate(notices)
    ]
    actual = rows(
        scan_licenses(documents(spark, entries)),
        "doc_id",
        "dice",
        "passage",
        "licenses",
    )
    assert actual == [
        (n, 1.0, passage, [name]) for n, (_, passage, name) in enumerate(notices)
    ]


def test_inline_notices_match_only_their_own_license(spark):
    mit = build_license_text("MIT")
    gpl = "under the GNU General Public License, version"
    # Synthetic license notices.
    notices = {
        f"licensed {gpl} 2 or licensed {gpl} 3": ["GPL-2.0", "GPL-3.0"],
        f"offered {gpl} 2 {mit}": ["GPL-2.0", "MIT"],
        mit.replace("The above", "all rights reserved the above"): [
            "MIT",
            "all-rights-reserved",
        ],
        f"licensed {gpl} 2 and " * 300
        + "released under the ISC License": ["GPL-2.0", "ISC"],
        "this work is licensed under the terms of a private contract": [],
        f"this work is not licensed {gpl} 3": [],
    }
    entries = [
        (n, f"{generate_text(n, 500)} {text} {generate_text(n, 500)}")
        for n, text in enumerate(notices)
    ]
    actual = rows(scan_licenses(documents(spark, entries)), "doc_id", "licenses")
    assert actual == list(enumerate(notices.values()))


def test_all_templates_match_when_split_by_paragraph_breaks(spark):
    templates = build_standard_templates()
    wrapped_texts = (
        "\n\n".join(textwrap.wrap(template.text, 20)) for template in templates
    )
    entries = [
        (n, f"{generate_text(n, 200)} {text} {generate_text(n, 200)}")
        for n, text in enumerate(wrapped_texts)
    ]
    actual = rows(
        scan_licenses(documents(spark, entries)), "doc_id", "dice", "licenses"
    )
    assert actual == [
        (n, 1.0, [template.license]) for n, template in enumerate(templates)
    ]


def test_pruning_preserves_sliding_window_matches(spark):
    rng = random.Random(1)
    templates = [
        LicenseTemplate(f"L{n}", "permissive", generate_text(n, n))
        for n in (2, 6, 11, 31)
    ]
    templates.append(
        LicenseTemplate(
            "repeating", "permissive", f"{generate_text(50, 20)} {generate_text(50, 8)}"
        )
    )
    entries = []
    for doc_id in range(300):
        # Add synthetic noise by randomly editing the template text.
        words = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 3)):
            start = rng.randint(0, len(words))
            words[start : start + rng.randint(0, 2)] = ["x"] * rng.randint(0, 2)
        prefix, suffix = (
            generate_text(seed + doc_id, rng.choice([0, 1, 60]))
            for seed in (1000, 2000)
        )
        entries.append((doc_id, " ".join([prefix, *words, suffix]).strip()))
    matches_df = find_licenses(documents(spark, entries), templates)
    assert rows(matches_df, "doc_id", "license", "dice") == reference_license_matches(
        entries, templates
    )


def test_handles_empty_corpus_or_template_list(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    scanned_df = scan_licenses(
        documents(spark, [(1, "All rights reserved.")]), templates=[]
    )
    assert rows(scanned_df, "doc_id", "license") == [(1, None)]
