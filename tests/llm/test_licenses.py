"""Test licence detection on injected notices and against brute-force passage-template matching."""

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_input_rows, prose
from tillbook.llm.license_templates import (
    APACHE_HEADER,
    MIT,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    Template,
)
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.queries import document_licenses

FILLER = prose(random.Random(1), 3000)
LICENSE_CASES = [
    (MIT, ["MIT"]),
    (f"{FILLER}\n\nCopyright 2020 Nobody\r\n\r\n{MIT.upper()}\n\n{FILLER}", ["MIT"]),
    (
        "".join(f"# {line}\n" for line in APACHE_HEADER.split("\n")) + f"\n{FILLER}",
        ["Apache-2.0"],
    ),
    (f"{FILLER}\nreleased under the MIT licence", ["MIT"]),
    (
        f"{FILLER}. Licensed under CC BY-NC 4.0. All rights reserved.",
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
    ),
    (
        "This work is licensed under the GNU\nGeneral Public License, version 2. Yes.",
        ["GPL-2.0"],
    ),
    ("A driving license was reserved for all. The rights stay.", []),
]


def bigrams(text: str) -> set[tuple[str, str]]:
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


def test_detects_injected_licenses_and_none_in_edge_case_rows(spark):
    rows = [(100 + i, text) for i, (text, _) in enumerate(LICENSE_CASES)]
    actual = scan_licenses(documents(spark, rows + EDGE_CASE_ROWS)).collect()
    expected = [(100 + i, licenses) for i, (_, licenses) in enumerate(LICENSE_CASES)]
    expected += [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows([(row.doc_id, row.licenses) for row in actual], expected)
    assert all(row[1:] == (None, None, [], []) for row in actual if not row.licenses)
    (notice,) = (row for row in actual if row.doc_id == 103)
    assert notice.matches == [("MIT", 1.0, "released under the MIT licence")]


@pytest.mark.parametrize("min_dice", [0.5, 0.85])
def test_pruning_bounds_cause_no_false_negatives(spark, min_dice):
    rng, texts = random.Random(2), []
    for template in [*TEMPLATES[:12] * 4, *rng.sample(TEMPLATES, 50)]:
        edit_rate = rng.choice([0, 0.05, 0.1, 0.3])
        words = re.findall(r"[^\W_]+", template.text)
        edited_words = (
            rng.choice(["", "x", f"{w} y"]) if rng.random() < edit_rate else w
            for w in words
        )
        texts.append(" ".join(edited_words))

    template_bigrams = [(name, bigrams(text)) for name, text in TEMPLATES]
    expected = []
    for doc_id, doc in enumerate(map(bigrams, texts)):
        neg_dice, name = min(
            (-2 * len(doc & ref) / (len(doc) + len(ref)), name)
            for name, ref in template_bigrams
        )
        expected.append(
            (doc_id, name, -neg_dice) if -neg_dice >= min_dice else (doc_id, None, None)
        )
    result_df = scan_licenses(documents(spark, enumerate(texts)), min_dice=min_dice)
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "license", "dice")), expected
    )


def test_detects_wrapped_licenses_without_surrounding_blank_lines(spark):
    prefix = prose(random.Random(3), 100)
    suffix = prose(random.Random(4), 100)
    cases = [
        (
            name,
            separator.join(
                [prefix, textwrap.fill(text, width, break_long_words=False), suffix]
            ),
        )
        for name, text in TEMPLATES
        for separator, width in [("\n", 25), ("\n", 70), (". ", 10_000)]
    ]
    result_df = scan_licenses(documents(spark, enumerate(text for _, text in cases)))
    expected = [(doc_id, [name], 1.0) for doc_id, (name, _) in enumerate(cases)]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "licenses", "dice")), expected
    )


def test_match_span_is_limited_only_by_template_size(spark):
    # A synthetic licence with many paragraphs, most of which add no new bigrams.
    clauses = [f"clause {number} binds party {number}" for number in range(20)]
    text = "\n\n".join(clauses[:10] + ["and so on"] * 500 + clauses[10:])
    docs = documents(spark, [(1, f"{FILLER}\n{text}\n{FILLER}")])
    assert scan_licenses(docs, [Template("own", text)]).first().matches == [
        ("own", 1.0, text)
    ]


def test_repeated_notice_does_not_hide_other_notices(spark):
    repeats = "Licensed under the MIT License\n" * 300
    text = f"All rights reserved\n{repeats}Released under CC0 1.0\n{repeats}"
    actual = scan_licenses(documents(spark, [(1, text)])).first()
    assert actual.licenses == ["CC0-1.0", ALL_RIGHTS_RESERVED, "MIT"]


def test_detects_notice_adjacent_to_or_inside_license(spark):
    notice = "This work is licensed under CC BY 4.0 too"
    texts = [f"{MIT}\n{notice}", MIT.replace("\n\n", "\nAll rights reserved.\n", 1)]
    result_df = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "licenses"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(0, ["CC-BY-4.0", "MIT"]), (1, [ALL_RIGHTS_RESERVED, "MIT"])],
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.85])
def test_best_match_equals_brute_force_over_all_spans(spark, min_dice):
    rng, texts, expected = random.Random(5), [], []
    template_bigrams = [(name, bigrams(text)) for name, text in TEMPLATES]
    for doc_id, template in enumerate([*TEMPLATES[:12], *rng.sample(TEMPLATES, 20)]):
        words = ("x" if rng.random() < 0.05 else word for word in template.text.split())
        body = textwrap.fill(" ".join(words), rng.choice([30, 80]))
        texts.append(text := f"{prose(rng, 60)}\n{body}\n{prose(rng, 60)}")
        boundaries = [
            0,
            *(match.end() for match in re.finditer(r"[.!?]\s|\n", text)),
            len(text),
        ]
        span_bigrams = [
            bigrams(text[start:end]) for start, end in combinations(boundaries, 2)
        ]
        neg_dice, name = min(
            (-2 * len(span & ref) / (len(span) + len(ref)), name)
            for span in span_bigrams
            for name, ref in template_bigrams
        )
        expected.append(
            (doc_id, name, -neg_dice) if -neg_dice >= min_dice else (doc_id, None, None)
        )
    result_df = scan_licenses(documents(spark, enumerate(texts)), min_dice=min_dice)
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "license", "dice")), expected
    )


def test_custom_templates_break_ties_by_name_and_empty_inputs_match_nothing(spark):
    docs = documents(spark, [(1, "Don't ${share} {this}!")])
    templates = [Template(name, "don't share this") for name in ("b", "a")] + [
        Template("c", "")
    ]
    assert scan_licenses(docs, templates).first().licenses == ["a"]
    assert scan_licenses(docs, []).first().licenses == []
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_scans_sample_dataset_without_python_udfs_or_shuffles(spark, medium_dir):
    result_df = document_licenses(spark, medium_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|Join|RDD", plan)
    texts = {
        doc_id: row["text"]
        for doc_id, row in read_input_rows(medium_dir, "documents").items()
    }
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)licens|rights reserved", text)
    }
    assert (
        {row.doc_id for row in result_df.collect() if row.license}
        == expected_ids
        != set()
    )
