import re

import corpus_pipeline
from starsift.common.scratch import materialize
from starsift.common.settings import create_local_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    replace_words,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_handles_edge_case_rows_and_preserves_columns(
    spark, corpus, corpus_folder
):
    item = corpus("benchmark").first().text
    text = random_text(1, 200)
    # The email address is synthetic.
    texts = [
        None,
        "",
        text,
        replace_words(text, 5),
        f"Solve: {item}",
        "ask a@b.example",
        random_text(3, 9),
    ]
    records = [
        (-len(texts) + n, text, None, None, None) for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_local_table(spark, [*records, records[-1]], SCHEMA)
    )
    docs = docs.selectExpr(
        "*", "false as kept", "true as contaminated", "7 as spans", "8 as size"
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, corpus_folder))
        assert result.dtypes == docs.dtypes
        ids_by_stage.append(sorted(-row.doc_id for row in result.collect()))
        docs = result
    assert ids_by_stage == [[1, 1, 2, 3, 4, 5], [1, 2, 3, 5], [1, 2, 5], [1, 2, 5]]

    mixed_by_id = {
        row.doc_id: row
        for row in corpus_pipeline.mix_sources(spark, docs, "").collect()
    }
    assert mixed_by_id[-2][:5] == (-2, "ask [EMAIL]", None, None, 11)
    assert mixed_by_id[-5].text == text
    assert mixed_by_id[-5][5:-1] == (
        *["extra"] * len(CONFLICTING_COLUMNS),
        False,
        True,
        7,
        8,
    )


def test_pipeline_outputs_cleaned_corpus_in_training_order(
    spark, corpus, corpus_folder
):
    result = corpus_pipeline.run(spark, corpus_folder).collect()
    positions = [row.position for row in result]
    texts = {row.doc_id: row.text for row in result}
    benchmark_items = [row.text for row in corpus("benchmark").collect()]

    assert positions == sorted(positions)
    assert len(set(texts.values())) == len(texts) > 500
    assert not any(item in text for text in texts.values() for item in benchmark_items)
    assert not any(re.search(r"\w@\w+\.\w", text) for text in texts.values())
