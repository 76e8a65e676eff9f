import random
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelftide.llm import queries
from shelftide.llm.corpus import select_text_bytes
from shelftide.llm.minhash import (
    MinHashConfig,
    estimated_similarity,
    near_duplicates,
    compute_sketches,
)
from shelftide.llm.statements import NEAR_DUPLICATES_SQL
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_checks_concurrently,
    collect_by_doc_id,
    corpus,
    apply_random_edits,
    assign_random_ids,
    generate_words,
)
from tests.work import measured


def brute_force(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[start : start + 5] for start in range(max(len(words) - 4, 1)) if words
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(component), doc_id == min(component))
        for doc_id, component in components.items()
    }


def check(spark, texts, **options):
    result_df = near_duplicates(corpus(spark, texts), **options)
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts)


def generate_near_threshold_texts(seed):
    """Generate variants mostly just below the similarity threshold, a chain of small edits, and short texts."""
    rng = random.Random(seed)
    base = generate_words(rng, 90)
    chain = [generate_words(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randint(2, 4)) for _ in range(120)]
    short_texts = [
        "Hello World",
        "hello\n world",
        "hello world again",
        "École",
        "école",
        "a a a a a",
        "a a a a a a",
    ]
    return assign_random_ids(
        [*map(" ".join, chain + variants), *short_texts, *EDGE_CASE_TEXTS * 2], seed
    )


def generate_templated_texts(rng, template_length, body_lengths):
    template = generate_words(rng, template_length, 10**7)
    return [
        " ".join(template + generate_words(rng, length, 10**7))
        for length in body_lengths
    ]


def generate_boilerplate_pages():
    """Generate three sites of 200 similar but below-threshold pages. The last page is just the third site's template."""
    rng = random.Random(5)
    sites = [(60, [25] * 200), (80, [16] * 200), (80, [16] * 199 + [0])]
    return dict(
        enumerate(
            page for site in sites for page in generate_templated_texts(rng, *site)
        )
    )


def test_matches_brute_force_including_tiled_buckets(spark):
    # With a 75-shingle template, pages with 12 and 13 page-specific words are exactly at the similarity threshold.
    pages = generate_templated_texts(
        random.Random(4), 79, [14, 30] * 15 + [13] * 10 + [12]
    )
    run_checks_concurrently(
        partial(check, spark, generate_near_threshold_texts(1)),
        partial(check, spark, generate_near_threshold_texts(2), block_bytes=15_000),
        partial(check, spark, dict(enumerate(pages)), block_bytes=2_000),
    )


def test_shared_boilerplate_does_not_cause_pairwise_comparisons(spark):
    texts = generate_boilerplate_pages()
    with measured(spark) as metrics:
        component_ids = collect_by_doc_id(
            near_duplicates(corpus(spark, texts), block_bytes=2_000), "component_id"
        )
    assert component_ids == {doc_id: min(doc_id, 400) for doc_id in texts}
    assert metrics.shuffled < 250 * len(texts)


def ring_of_pages(count):
    """Generate pages from one template that share a teaser with each neighbour, leaving little unique content."""
    rng = random.Random(count)
    template = generate_words(rng, 80, 10**7)
    teasers = [
        generate_words(rng, 16 if page % 10 else 40, 10**7) for page in range(count)
    ]
    return {
        page: " ".join(teasers[page - 1] + template + teasers[page])
        for page in range(count)
    }


def test_shuffle_scales_linearly_for_buckets_that_cannot_be_fully_pruned(spark):
    shuffle_sizes = []
    for texts in map(ring_of_pages, (200, 800)):
        texts |= {
            -page: f"{texts[page]} once more" for page in range(7, len(texts), 20)
        }
        with measured(spark) as metrics:
            check(spark, texts, block_bytes=4_000)
        shuffle_sizes.append(metrics.shuffled)
    assert shuffle_sizes[1] < 5 * shuffle_sizes[0], shuffle_sizes


def test_finds_duplicates_when_first_bucket_member_has_no_match(spark):
    rng, texts = random.Random(3), {}
    for group in range(150):
        shared_words = generate_words(rng, 78, 10**7)
        extra_words = generate_words(rng, 26, 10**7)
        # Of 100 shingles, the last text shares 75 with the second and 74 with the first.
        texts[group] = " ".join(generate_words(rng, 25, 10**7) + shared_words)
        texts[1_000 + group], texts[2_000 + group] = " ".join(
            shared_words + extra_words[:1]
        ), " ".join(shared_words + extra_words)
    component_ids = collect_by_doc_id(
        near_duplicates(corpus(spark, texts)), "component_id"
    )
    assert component_ids == {
        doc_id: doc_id - 1_000 if doc_id >= 2_000 else doc_id for doc_id in texts
    }


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_estimate_is_unbiased_with_theoretical_variance(spark, bits):
    rng = random.Random(bits)
    config = MinHashConfig(shingle_words=1, bits=bits)
    texts = {}
    for pair in range(400):
        words = generate_words(rng, 20, 10**9)
        texts[2 * pair], texts[2 * pair + 1] = " ".join(words[:15]), " ".join(words[5:])
    signatures = compute_sketches(
        select_text_bytes(corpus(spark, texts)), config
    ).groupBy(expr("doc_id DIV 2"))
    estimates = signatures.agg(
        estimated_similarity(F.min("signature"), F.max("signature"), config)
    ).toArrow()[1]
    mismatch_prob = 0.5 * (1 - 2.0**-bits)
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.012)
    assert np.std(estimates) == pytest.approx(
        (mismatch_prob * (1 - mismatch_prob) / 160) ** 0.5 / (1 - 2.0**-bits), rel=0.15
    )


def test_report_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_copies(spark, sample_dir), NEAR_DUPLICATES_SQL, sample_dir
    )
