"""Corpus tables for tests. All texts, insults and addresses are synthetic."""

import random

import pyarrow.parquet as pq
from hypothesis import strategies as st

from tests.support import make_arrow_table, make_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "score",
    "document",
    "fingerprint",
    "key",
    "shard",
    "row",
    "toxic",
    "ids",
    "partition",
    "payload",
    "count",
]
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}
SYLLABLES = {
    "en": "th ing er on st wh ou".split(),
    "de": "sch ung ü keit pf ä tz".split(),
}
INSULTS = ["numbskull", "dimwit", "oaf"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "12 345 !!! ...",
    "  leading and trailing  ",
    "a\x00b\x1fc\x85d\xa0 e   f　",
    "É é é İ ΟΔΟΣ ß ﬁ ×. ÷, 漢字かな 🙂👩‍🔬 ﻿�",
    "it's we'll they're 'll'll",
    "x<|endoftext|>y <|startoftext|>  <|endoftext|>",
    "line\n\nline \n line\r\n\n\n",
    "=" * 300 + " " * 100 + "a" * 500,
]
# Fragments for generating texts that exercise token boundaries.
FRAGMENTS = [
    *" \n\t.,'!$aZé×7漢🙂İΣ́\xa0 ",
    "  ",
    "'ll",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "=====",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=120
).map("".join)


def prose(seed, n_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def insulting(seed, n_words, lang="en"):
    words = prose(seed, n_words, lang).split()
    return " ".join(
        INSULTS[(seed + i) % 3] if i % 20 == 7 else word for i, word in enumerate(words)
    )


LEAKED_TEXT = prose("leak", 30)
# Spans more than two task-level processing blocks, with the leaked benchmark text at the very end.
LONG_TEXT = f"{prose('long', 95_000)}\n{LEAKED_TEXT}"


def make_edge_case_tables():
    languages = enumerate(["en", "de", "en"] * 40)
    base_docs = [
        (n, (prose if n % 4 else insulting)(n, 60, lang), lang) for n, lang in languages
    ]
    edge_case_docs = [
        (200 + n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, "é" * 270_000])
    ]
    duplicate_docs = [
        base_docs[1],
        base_docs[1],
        (2, prose("same id", 40), "en"),
        (-5, base_docs[3][1], "de"),
        (2**62, base_docs[3][1], None),
    ]
    null_id_docs = [
        (None, text, "en")
        for text in (base_docs[5][1], prose("nameless", 40), None, LEAKED_TEXT)
    ]
    sources = ["web", "web", None, "books", "web", ""]
    rng = random.Random(0)
    vectors = [
        (n, [rng.gauss(0, 1) * (1 + n % 3) for _ in range(4)]) for n in range(1, 15)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    vectors += [(100 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
    vectors += [
        (0, vectors[0][1]),
        (0, vectors[0][1]),
        (-20, vectors[0][1]),
        (40, [1.0]),
        (None, [9.0] * 4),
    ]
    bodies = [
        None,
        "",
        "<p>é</p>",
        "<p>é</p>",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        LONG_TEXT,
        LONG_TEXT,
        "alone",
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: x",
        "http://example.org/é: 1",
    ]
    pages = [(9 - n, urls[n % 4], body) for n, body in enumerate(bodies)]
    return {
        "documents": [
            (*row, sources[n % 6])
            for n, row in enumerate(
                base_docs + edge_case_docs + duplicate_docs + null_id_docs
            )
        ],
        "labels": [(n, int(n % 4 == 0)) for n in range(120)]
        + [(0, 1), (1, None), (None, 1), (200, 1), (999, 0)],
        "benchmark": [
            (1, LEAKED_TEXT),
            (1, LEAKED_TEXT),
            (None, LEAKED_TEXT.upper()),
            (2, None),
            (3, "..."),
            (4, "two words"),
        ],
        "embeddings": vectors,
        "pages": [
            *pages,
            pages[-1],
            (None, None, "alone"),
            (None, None, "only nameless"),
        ],
    }


def write_corpus(output_dir, tables):
    """Write all corpus tables with `CONFLICTING_COLUMNS` added. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        extra_ddl = "".join(
            f", {column} string"
            for column in CONFLICTING_COLUMNS
            if f" {column} " not in ddl
        )
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl + extra_ddl),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def make_documents_df(spark, texts):
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")
