from lendwatch.llm.decontamination import detect_contamination, drop_contaminated
from lendwatch.llm.queries import benchmark_contamination
from lendwatch.sources.scratch import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    sorted_rows,
    generate_text,
    read_rows,
)
from tests.support import measured_work

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {}. Then {} walks {} {} home. How far did {} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 4, "miles", "she"
)
SHORT_ITEM = "Name the longest river of Peru"
NUMERIC_ITEM = "12 + 35 * 7 - 18 / 3 + 41 * 2 - 9 + 100"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (5, ORIGINAL_QUESTION),
    (2, SHORT_ITEM),
    (3, NUMERIC_ITEM),
    (4, "too short"),
    (6, None),
    (None, generate_text(77)),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def test_flags_copies_and_consistent_substitutions_but_not_superficial_matches(
    spark, no_broadcasts
):
    cases = {
        ORIGINAL_QUESTION: (1, 0),
        ORIGINAL_QUESTION.upper(): (1, 0),
        ORIGINAL_QUESTION.title(): (1, 0),
        ORIGINAL_QUESTION.lower().replace(" ", " |\n").replace(".", ""): (1, 0),
        QUESTION_TEMPLATE.format(
            "Tom", "1,200.5", "km", "Ann", "Tom", "nine", "km", "he"
        ): (1, 6),
        QUESTION_TEMPLATE.format("Tom", 1, "yard", "Ann", "Tom", 2, "yards", "he"): (
            1,
            7,
        ),
        " ".join(ORIGINAL_QUESTION.split()[:14]): (1, 0),
        SHORT_ITEM.replace("Peru", "Chile"): (2, 1),
        NUMERIC_ITEM: (3, 0),
        QUESTION_TEMPLATE.format(
            "Tom", 3, "miles", "Ann", "Sue", 4, "miles", "he"
        ): None,
        QUESTION_TEMPLATE.format(
            "Tom", 3, "miles", "Tom", "Tom", 4, "miles", "he"
        ): None,
        QUESTION_TEMPLATE.format(
            "Tom", 3, "miles", "Ann", "Tom", 4, "hours", "he"
        ): None,
        " ".join(ORIGINAL_QUESTION.split()[:9]): None,
        " ".join(map(str, range(30))): None,
        "too short": None,
    }
    docs = make_documents(
        spark,
        [
            (n, f"{generate_text(n)} {text} {generate_text(-n)}")
            for n, text in enumerate(cases)
        ],
    )
    report = (
        detect_contamination(docs, make_benchmark(spark)).orderBy("doc_id").collect()
    )
    assert [
        (row.item_id, row.changed_slots) if row.contaminated else None for row in report
    ] == list(cases.values())
    assert (report[0].n_items, report[0].matched_tokens, report[0].coverage) == (
        1,
        23,
        1.0,
    )


def test_detects_contamination_across_segment_boundaries(spark):
    docs = make_documents(
        spark,
        [
            (n, f"{generate_text(n, n)} {ORIGINAL_QUESTION}")
            for n in (0, *range(230, 260))
        ],
    )
    assert {
        row.coverage
        for row in detect_contamination(
            docs, make_benchmark(spark, BENCHMARK_ITEMS[:1])
        ).collect()
    } == {1.0}


def test_shared_preamble_does_not_shuffle_every_item_document_pair(
    spark, no_broadcasts
):
    preamble = generate_text(1000, 20)
    items = [
        (n, f"{preamble} question {generate_text(2000 + n, 6)}") for n in range(200)
    ]
    texts = [
        f"{generate_text(n, n % 40)} {preamble} aside {generate_text(3000 + n, 5)}"
        for n in range(400)
    ] + [items[7][1]]
    with measured_work(spark) as metrics:
        report = detect_contamination(
            make_documents(spark, enumerate(texts)), make_benchmark(spark, items)
        ).collect()
    actual = [(row.n_items, row.item_id, row.matched_tokens) for row in sorted(report)]
    assert actual == [(200, 0, 20)] * 400 + [(200, 7, 27)]
    assert 0 < metrics["shuffled"] < len(items) * len(texts)


def test_job_flags_documents_sharing_a_13_gram_with_the_benchmark(spark, sample_dir):
    def extract_ngrams(text, n):
        words = "".join(
            char if char.isalnum() else " " for char in text.lower()
        ).split()
        return set(zip(*(words[start:] for start in range(n))))

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item["text"], n)
                for item in read_rows(sample_dir, "benchmark")
            )
        )
        return {
            doc["doc_id"]
            for doc in read_rows(sample_dir, "documents")
            if extract_ngrams(doc["text"], n) & benchmark_ngrams
        }

    report = benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(read_rows(sample_dir, "documents"))
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in report if row.contaminated}
        <= find_overlapping_doc_ids(8)
    )


def test_handles_edge_case_rows(spark):
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (7, f"{LONG_TEXT} {ORIGINAL_QUESTION}"),
        (8, generate_text(77)),
        (8, generate_text(77)),
    ]
    docs = make_documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    report = (
        detect_contamination(docs, make_benchmark(spark))
        .select("doc_id", "contaminated")
        .collect()
    )
    assert sorted_rows(report) == sorted_rows(
        (row[0], row in contaminated_rows) for row in EDGE_CASE_ROWS + contaminated_rows
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark))
    assert clean_df.dtypes == docs.dtypes and sorted_rows(
        clean_df.select("doc_id", "text").collect()
    ) == sorted_rows(EDGE_CASE_ROWS)


def test_empty_inputs_report_no_contamination(spark):
    assert (
        detect_contamination(make_documents(spark, []), make_benchmark(spark)).count()
        == 0
    )
    assert (
        not detect_contamination(
            make_documents(spark, [(1, ORIGINAL_QUESTION)]), make_benchmark(spark, [])
        )
        .first()
        .contaminated
    )
