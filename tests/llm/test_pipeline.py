"""End-to-end pipeline tests on the sample dataset with injected test documents."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support.comparing import rows
from trueup.llm.tables import read_corpus_table
from trueup.sources.scratch import keep


def collect_texts_by_id(docs):
    return dict(rows(docs, "doc_id", "text"))


def is_long(passage):
    return len(passage.split()) >= 50 or len(passage) >= 400


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, sample, documents
):
    labels = sample("labels", "quality")
    texts = sample("documents", "text")
    long_text = " ".join(
        reversed(" ".join(texts[n] for n in labels if labels[n]).split())
    )
    extra_df = documents([*enumerate([long_text, *EDGE_CASE_TEXTS], 10**6)] * 2)
    docs = read_corpus_table(spark, sample_dir, "documents").union(extra_df)
    results = [
        with_conflicting_columns(docs, "score kept spans size copies row token_ids")
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(keep(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered_df, deduped_df, trimmed_df, mixed_df, tokens_df = results

    accepted = collect_texts_by_id(filtered_df)
    assert sum((n in accepted) == label for n, label in labels.items()) >= 0.98 * len(
        labels
    )

    groups = brute_force.near_duplicate_groups(accepted, 5, 80)
    assert rows(deduped_df, "doc_id") == [(n,) for n, *_, is_kept in groups if is_kept]

    before = collect_texts_by_id(deduped_df)
    after = collect_texts_by_id(trimmed_df)
    spans = brute_force.repeated_spans(before, corpus_pipeline.MIN_REPEAT_BYTES)
    expected_ids = {
        n for n in spans if any(is_long(before[n].encode()[a:b]) for a, b in spans[n])
    }
    assert (
        {n for n in before if after.get(n, "gone") != before[n]}
        == expected_ids
        != set()
    )
    assert trimmed_df.filter("n_chars <> length(text)").isEmpty()

    sampled = rows(mixed_df, "doc_id", "text")
    assert len(after) > len({*sampled}) < len(sampled) and {*sampled} < {*after.items()}
    word_counts = [
        sum(len(brute_force.words(text)) for _, text in records)
        for records in (sampled, after.items())
    ]
    assert word_counts[0] == pytest.approx(
        word_counts[1], abs=len(long_text.split()) / 2
    )

    columns = ("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert rows(tokens_df, *columns) == brute_force.compute_token_digests(sampled)


def test_removes_repeated_passages_by_word_or_byte_threshold(
    spark, sample_dir, documents
):
    at_word_threshold = " ".join(f"w{n:02}" for n in range(50))
    below_thresholds = " ".join(f"words{n:02}" for n in range(49))
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 134)))
    passages = [
        at_word_threshold,
        at_word_threshold,
        cjk_text,
        cjk_text,
        below_thresholds,
        below_thresholds,
    ]
    texts = [
        f"{generate_text(n, 9)} {n}{passage}{n}" for n, passage in enumerate(passages)
    ]
    trimmed_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(texts), sample_dir
    )
    expected = [
        text.replace(at_word_threshold, "").replace(cjk_text, "") for text in texts
    ]
    assert collect_texts_by_id(trimmed_df) == dict(enumerate(expected))


def test_empty_corpus_produces_no_tokens(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
