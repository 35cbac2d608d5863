"""Tests for PII redaction. All addresses, phone numbers and card numbers are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import regex
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    assert_result,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)
from transfer_risk.llm.pii import DisclosurePolicy, EntityType, sanitise


def digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    luhn_terms = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    )
    return (
        16 <= len(digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, str.lower),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
        str,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card, digits),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
        digits,
    ),
}


def brute_force(rows, policy):
    def find_mentions(text):
        return [
            (kind, *match.span(), (kind, normalise(match[0])))
            for kind, (pattern, is_valid, normalise) in REFERENCE_PII_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]

    def extract_terms(text, excluded_mentions=()):
        for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", text):
            if not any(
                start <= match.start() < end for _, start, end, _ in excluded_mentions
            ):
                yield *match.span(), match[
                    0
                ].lower(), f"{match[0].lower()[: policy.stem_length]}*"

    doc_freq = Counter()
    cooccurrences = defaultdict(list)
    for _, text in rows:
        mentions = find_mentions(text or "")
        doc_freq.update(
            {entity for *_, entity in mentions}
            | {f for _, _, *forms in extract_terms(text or "") for f in forms}
        )
        for pair in {
            (entity, form)
            for _, _, *forms in extract_terms(text or "")
            for *_, entity in mentions
            for form in forms
        }:
            cooccurrences[pair].append(text)

    def discloses(form, entity):
        texts = cooccurrences[entity, form]
        information_content = math.log(len(rows) / doc_freq[entity])
        joint_count = policy.single_use_weight if len(texts) == 1 else len(texts)
        return (
            joint_count
            and math.log(joint_count / doc_freq[form]) + information_content
            > policy.max_disclosure * information_content
        )

    for doc_id, text in rows:
        mentions = find_mentions(text or "")
        spans = [
            (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in mentions
        ]
        for start, end, *forms in extract_terms(text or "", mentions):
            term_discloses, stem_discloses = (
                any(discloses(form, entity) for *_, entity in mentions)
                for form in forms
            )
            if term_discloses:
                kind, mask = (
                    ("removed", "[REMOVED]")
                    if stem_discloses
                    else ("generalised", forms[1])
                )
                spans.append((kind, start, end, mask))
        spans.sort(
            key=lambda span: [*REFERENCE_PII_RULES, "generalised", "removed"].index(
                span[0]
            )
        )
        masked, offset = "", 0
        for _, start, end, mask in sorted(spans, key=lambda span: span[1]):
            masked = masked + (text[offset:start] + mask if start >= offset else "")
            offset = max(offset, end)
        span_records = [
            {"kind": kind, "start": start, "end": end} for kind, start, end, _ in spans
        ]
        yield doc_id, span_records, text and masked + text[offset:]


def test_matches_brute_force(spark, either_size):
    texts = [
        f"😀 Dr Zyxwell of Springfield, Ann@Mail.example, the {generate_text(i, 60)} Zyxwell"
        for i in range(4)
    ]
    texts += [
        f"the spring sprang, Dr of {generate_text(i, 30)}" for i in range(10, 40)
    ] + ["Springfield"]
    texts += [
        "a@b.c_d@e.f x@y é@z.org 1.2.3.4.5 1.2.3.256 0000001.2.3.4 99999999999.1.1.1",
        "4111 1111 1111 1111, 4111-1111-1111-1112, 5 4111111111111111, +4111111111111111",
        "+1 (555) 010-9999 +1234567 +10.20.30.40 +15550109999@sms.example",
    ]
    rng = random.Random(3)
    fragments = [
        *"+.-@ (a_é",
        ".1",
        ".25",
        "4111",
        "1111",
        "4111111111111111",
        "x@y.z",
        "+1 555 010 99",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(60)]
    rows = with_edge_case_rows(texts)
    policy = DisclosurePolicy()
    result_df = sanitise(
        make_documents_df(spark, rows).withColumn("spans", lit(0)), policy=policy
    )
    expected = list(brute_force(rows, policy))
    assert_result(result_df, "doc_id spans sanitised_text", expected)
    assert (
        expected[3][2]
        == f"😀 Dr [REMOVED] of spr*, [EMAIL], the {generate_text(3, 60)} [REMOVED]"
    )
    assert expected[34][1:] == ([], "Springfield")


def test_redacts_term_cooccurring_with_email_in_distinct_or_duplicate_documents(spark):
    rows = [
        (1, "Zyxwell wrote ann@mail.example"),
        (2, "Ask Zyxwell: ann@mail.example"),
        (3, "Ask who wrote"),
    ]
    rows += [(i, "Quillon bob@mail.example") for i in (4, 5, 6)]
    expected = [
        "[REMOVED] wrote [EMAIL]",
        "Ask [REMOVED]: [EMAIL]",
        "Ask who wrote",
        *["[REMOVED] [EMAIL]"] * 3,
    ]
    assert_result(
        sanitise(make_documents_df(spark, rows)),
        "doc_id sanitised_text",
        enumerate(expected, 1),
    )


def test_redacts_only_rare_terms_when_email_occurs_in_one_document(spark):
    rows = [
        (0, "Quillon often wrote bob@mail.example"),
        (1, "often"),
        *((i, "who wrote") for i in range(2, 100)),
    ]
    expected = [(0, "[REMOVED] often wrote [EMAIL]"), *rows[1:]]
    assert_result(
        sanitise(make_documents_df(spark, rows)), "doc_id sanitised_text", expected
    )


def test_redacts_name_in_heading_far_from_email_in_signature(spark):
    body = "who wrote " * 100
    rows = [
        (1, f"Zyxwell {body}ann@mail.example"),
        (2, f"Zyxwell: {body}ann@mail.example"),
        (3, body),
    ]
    expected = [
        (1, f"[REMOVED] {body}[EMAIL]"),
        (2, f"[REMOVED]: {body}[EMAIL]"),
        (3, body),
    ]
    assert_result(
        sanitise(make_documents_df(spark, rows)), "doc_id sanitised_text", expected
    )


def test_redacts_name_contained_in_email_address(spark):
    rows = [
        (1, "Zyxwell: zyxwell@mail.example"),
        (2, "zyxwell@mail.example"),
        (3, "who wrote"),
    ]
    expected = [(1, "[REMOVED]: [EMAIL]"), (2, "[EMAIL]"), (3, "who wrote")]
    assert_result(
        sanitise(make_documents_df(spark, rows)), "doc_id sanitised_text", expected
    )


def test_counts_whole_terms_at_any_distance(spark):
    # Cover one- to four-byte UTF-8 letters, varying distances from the email address, and very long terms.
    texts = [
        f"{variant} {letter * 3}{gap}{'😀' * gap}u{gap}@m{ord(letter)}.example{'😀' * gap}{gap}{letter * 200} {variant}"
        for letter in "xé語𝒳"
        for gap in range(1, 11)
        for variant in "ab"
    ]
    rows = list(enumerate(texts))
    policy = DisclosurePolicy()
    expected = list(brute_force(rows, policy))
    assert_result(
        sanitise(make_documents_df(spark, rows), policy=policy),
        "doc_id spans sanitised_text",
        expected,
    )
    assert [len(spans) for _, spans, _ in expected[:20:2]] == [3] * 10


def test_scales_to_long_character_runs_and_email_lists(spark):
    emails_text = " ".join(f"user{i}@mail.example" for i in range(20_000))
    rows = [
        (1, "7" * 300_000),
        (2, "1 " * 200_000),
        (3, "a" * 300_000 + "@"),
        (4, "a@" + "b." * 100_000),
        (5, emails_text),
    ]
    expected = [*rows[:3], (4, "[EMAIL]."), (5, " ".join(["[EMAIL]"] * 20_000))]
    assert_result(
        sanitise(make_documents_df(spark, rows)), "doc_id sanitised_text", expected
    )


def test_redacts_custom_entity_types(spark):
    result_df = sanitise(
        make_documents_df(spark, [(1, "Has Flu."), (2, "Fluent.")]),
        [EntityType("illness", r"(?i)\bflu\b")],
    )
    assert_result(result_df, "sanitised_text", [("Has [ILLNESS].",), ("Fluent.",)])


def test_empty_table(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
