"""Small test tables of edge-case rows. All data is synthetic, including the malformed bytes and invalid counts."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "corpus_lines": dict(
        file_name=_TEXT,
        folder=_TEXT,
        byte_offset=_LONG,
        text=_TEXT,
        written_at=_TIME,
        arrived_at=_TIME,
    ),
    "raw_files": dict(file_path=_TEXT, modified_at=_TIME, raw_bytes=pa.binary()),
    "file_updates": dict(
        update_id=_LONG,
        file_name=_TEXT,
        change_kind=_TEXT,
        text=_TEXT,
        changed_at=_TIME,
        arrived_at=_TIME,
    ),
    "file_labels": dict(file_name=_TEXT, author=_TEXT, genre=_TEXT),
    "saved_file_counts": dict(packed_key=_TEXT, cnt=_INT, run_id=_LONG),
    "saved_word_counts": dict(word=_TEXT, cnt=_INT, run_id=_LONG),
    "stop_words": dict(word=_TEXT),
    "skip_patterns": dict(pos=_LONG, pattern=_TEXT),
    "documents": dict(doc_id=_LONG, text=_TEXT, source=_TEXT),
}

START_TIME = datetime(2025, 1, 4, tzinfo=UTC)
FILE_NAMES = [
    "big.txt",
    "a-b.txt",
    "ab.txt",
    "007.txt",
    "x#y.txt",
    "c+d %20.TXT",
    "été=1.md",
    "abc",
    "1",
]
STOP_WORDS = [
    "the",
    "and",
    "the",
    "of",
    "Sea",
    " wind",
    "",
    None,
    "it's",
    "100",
    "a\\b",
    "${x}",
]
PATTERNS = [
    r"^ *[0-9]+\.",
    r"\.",
    None,
    r"\,",
    "",
    "[!?]+",
    '["“”]',
    r"\.",
    "--",
    "-$",
    "[A-Z]{2,}",
]
_EDGE_CASE_TOKENS = [
    *"the The and of it's sea SEA, wind. rain! -12 +345 3.14 1,000 100 + a#b sea-salt dash- a\\b ${x}".split(),
    *[
        "été",
        "e\u0301te\u0301",
        "море",
        "a\U0001f319",
        "\U0001f319ab",
        "no\xa0break",
        "v\x0btab",
        "123\x85x",
    ],
    *[
        "one\u2028line",
        "١٢٣",
        "lighthouse",
        "lighthause",
        "lighthouses",
        "lightouse",
        "harbours",
        "harbors",
    ],
]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    vocabulary = _EDGE_CASE_TOKENS + [f"word{i}x" for i in range(400)]
    weights = [1 / (1 + rank / 3) for rank in range(len(vocabulary))]

    def make_line(num_tokens: int | None = None) -> str:
        tokens = rng.choices(
            vocabulary,
            weights,
            k=rng.randrange(12) if num_tokens is None else num_tokens,
        )
        return rng.choice(["", "", "\t", "12. "]) + rng.choice(
            [" ", " ", "\t", " \f"]
        ).join(tokens)

    def make_text(num_lines: int) -> str:
        return "".join(
            make_line() + rng.choice(["\n", "\r\n", "\r"]) for _ in range(num_lines)
        )

    def make_timestamp(days: int = 17) -> datetime:
        return START_TIME + timedelta(hours=rng.randrange(days * 24))

    lines = []
    for name, folder in [
        *((name, "main") for name in FILE_NAMES),
        ("big.txt", "annex"),
        ("ab.txt", "annex"),
    ]:
        offset = 2**31 - 500 if folder == "annex" else 0
        for _ in range(150 if name == "big.txt" else 25):
            offset += rng.choice([1, 20, 40, 700])
            written_at = make_timestamp()
            delay = timedelta(hours=rng.choice([0, 1, 24, 25, 200, -300]))
            content = rng.choices([make_line(), None, make_line(90)], [60, 2, 1])[0]
            lines.append(
                (
                    name,
                    folder,
                    offset,
                    content,
                    written_at if rng.random() > 0.05 else None,
                    written_at + delay,
                )
            )
    burst_time = START_TIME + timedelta(days=9)
    lines += [
        ("wordless.txt", "main", 0, "the 12 a", START_TIME, START_TIME),
        ("null.txt", "lost", 0, None, None, START_TIME),
        ("flat.txt", "main", 0, "storm " * 30, burst_time, burst_time),
        ("big.txt", "main", 0, "FIRST SAILOR\tYorbam, the sea", START_TIME, START_TIME),
        (
            "old.txt",
            "main",
            0,
            "ancient sea",
            datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
            START_TIME,
        ),
    ]
    lines += rng.choices(lines, k=40) + [lines[3]] * 30
    rng.shuffle(lines)

    def make_update(update_id: int) -> tuple:
        name = rng.choice([*FILE_NAMES[1:6], "new.txt", None])
        change_kind = rng.choice(["put", "put", "put", "put", "delete", "PUT", None])
        changed_at = rng.choice(
            [
                START_TIME,
                START_TIME + timedelta(days=1),
                START_TIME + timedelta(days=2),
                None,
            ]
        )
        return (
            update_id,
            name,
            change_kind,
            rng.choice([make_text(40), make_text(3), make_text(3), "", None]),
            changed_at,
            make_timestamp(),
        )

    updates = [make_update(update_id) for update_id in rng.sample(range(100), 40)]
    counts = [1, 2, 3, 5, 2**31 - 1, 0, -7, None]
    keys = [f"{word}#{name}" for word in vocabulary[:50] for name in FILE_NAMES] + [
        None,
        "",
        "#",
        "w#",
        "#f",
        "w",
    ] * 9
    contents = [make_text(30).encode() for _ in FILE_NAMES]
    raw_files = {
        **dict(zip(FILE_NAMES, contents, strict=True)),
        "bom.txt": b"\xef\xbb\xbffirst\r\nsecond\rthird\n\nbad\xffbyte cut\xe2\x82 half\xed\xa0\x80pair",
        "only-bom.txt": b"\xef\xbb\xbf",
        "empty.txt": b"",
        "blank.txt": b"\n",
        "star*[1]{a,b}?.txt": b"globbed name\n",
        **dict.fromkeys(
            ["_hidden.txt", "_k=v.txt", ".dot.txt", "old/nested.txt", "k=v/nested.txt"],
            b"unseen\n",
        ),
    }
    labels = [
        ("big.txt", "Ash", "play"),
        ("ab.txt", "Birch", None),
        ("a-b.txt", "Ash", "poem"),
        ("abc", None, "poem"),
    ]
    return {
        "corpus_lines": lines,
        "raw_files": [
            (path, make_timestamp(), content) for path, content in raw_files.items()
        ],
        "file_updates": updates + updates[:6],
        "file_labels": [
            *labels,
            labels[0],
            ("1", "Cedar", "tale"),
            ("absent.txt", "Elm", "tale"),
        ],
        "saved_file_counts": [
            (rng.choice(keys), rng.choice(counts), rng.randrange(3)) for _ in range(900)
        ],
        "saved_word_counts": [
            (
                rng.choice([*vocabulary[:150], None, ""]),
                rng.choice(counts),
                rng.randrange(3),
            )
            for _ in range(900)
        ],
        "stop_words": [(word,) for word in STOP_WORDS],
        "skip_patterns": list(enumerate(PATTERNS))[::-1],
        "documents": [
            (
                doc_id,
                rng.choice([make_text(60), make_text(2), None, ""]),
                rng.choice(["web", "books", "", None]),
            )
            for doc_id in range(20)
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
