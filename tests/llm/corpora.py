"""Small test corpora. All text is synthetic."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fundloom import crosscheck

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "row words score kept fingerprint place run content verdict evidence train token label held_out n_words a.b"
).split()
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni",
    "bb": "lor mer sol vel dor pel ros",
    "cc": "жи ба ну ль ст ой ще",
}


def prose(seed, n_words, lang="aa"):
    """Generate sentences in a synthetic language where one-syllable words are the most frequent."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() if n % 9 == 0 else word + "." * (n % 9 == 8)
        for n, word in enumerate(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "One  two\nTHREE",
    "  leading and trailing   spaces  ",
    "line\r\nline\r\n\nline\nline\n \n \n",
    "ÄÖÜ İstanbul ẞ ﬁ ①  no  break\u0085 x　 y € 5 é",
    "日本語のテキストには空白がない。" * 30,
    "😀 🤖🤖 \x00 \x01 \x7f ﻿",
    "it's they'll <s> </s> <unk> a <|endoftext|>b \n <|endoftext|> c",
    "a▁b ▁ ▁▁ c" + " " * 50 + "d",
    "12345 67.890 #*$%&|<> ?!",
    "a b c d e f g h " * 3 + "i j k l m n o p q a b c d e f g h",
    "x" * 3000,
    prose(1, 30_000),
]
EDGE_CASE_DOCUMENTS = [
    *(
        (doc_id, text, [None, "aa"][doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (100 + n, prose(n, 40 + 7 * n, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 12)
    ),
    *[(200, prose(200, 300), "aa")] * 3,
    (201, prose(200, 300), "aa"),
    (201, prose(201, 60), "aa"),
    (202, prose(200, 299), "aa"),
    (None, prose(203, 60), None),
    (None, prose(201, 60), "aa"),
    (-5, None, None),
    (2**63 - 1, "one", "aa"),
]
EDGE_CASE_LABELS = [
    (0, 1),
    (1, 0),
    (2, None),
    (None, 1),
    (100, 0),
    (100, 1),
    (101, 0),
    (101, 0),
    (200, 0),
    (999, 1),
]
EDGE_CASE_PAGES = [
    (1, "a", None),
    (2, None, ""),
    (None, None, "<p>A page without an id still has its text.</p>"),
    *[(3, "c", "<article><p>Twice.</p></article>")] * 2,
    (4, "d", "<div>" * 3000 + "<p>Deep down there is a sentence.</p>" * 2000),
    (5, "e", "<![bad[ <p <<>> </ &#xZZ; &#99999999; &#" + "9" * 5000 + "; <!-- open"),
]


def write_corpus_folder(path: Path, documents=(), labels=(), pages=()) -> str:
    """Write the documents, labels and pages tables as three Parquet files each, with `CLASHING_COLUMNS` appended."""
    for (name, schema), rows in zip(SCHEMAS.items(), (documents, labels, pages)):
        (path / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows[part::3]], schema
            )
            for column in CLASHING_COLUMNS:
                table = table.append_column(
                    column, pa.array([column] * len(table), pa.string())
                )
            pq.write_table(table, path / f"{name}.parquet" / f"{part}.parquet")
    return str(path)


def read_table_rows(corpus_dir, table_name, *columns) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def stated(corpus_dir, query_name) -> list[tuple]:
    """Run a cross-check query and return its rows. DuckDB has no CRC-32, so ID checksums come from a lookup table."""
    documents = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    ids = sorted({str(doc_id) for doc_id in documents["doc_id"].to_pylist()})
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.register("documents", documents)
        connection.register(
            "checksums",
            pa.table(
                {"id": ids, "crc": [zlib.crc32(doc_id.encode()) for doc_id in ids]}
            ),
        )
        connection.execute(
            "CREATE MACRO crc32(wanted) AS (SELECT crc FROM checksums WHERE id = wanted)"
        )
        return connection.execute(crosscheck.statement(query_name)).fetchall()


def tokenize_lowercase(text) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
