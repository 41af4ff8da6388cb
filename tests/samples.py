"""Test data. All rows and log lines are synthetic, and many are deliberately malformed."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.sources.schema import ACTION_SCHEMA, DELIVERY_SCHEMA, FIELD_NAMES

SCHEMAS = {
    "visit_actions": to_arrow_schema(ACTION_SCHEMA),
    "action_deliveries": to_arrow_schema(DELIVERY_SCHEMA),
    "target_paths": pa.schema({"path_id": pa.int64(), "page_list": pa.string()}),
    "watched_categories": pa.schema(
        {"list_name": pa.string(), "category_id": pa.string()}
    ),
}

# Just before the daylight saving time gap in the test session's time zone.
START = datetime(2024, 3, 10, 1, 30)

SHOP_LOG = """\
2020-07-01_1_s1_1_2020-07-01 10:00:01_phone_-1_-1_null_null_null_null_7
2020-07-01_1_s1_2_2020-07-01 10:00:02_null_1_11_null_null_null_null_7
2020-07-01_1_s1_3_2020-07-01 10:00:03_null_1_12_null_null_null_null_7
2020-07-01_1_s1_4_2020-07-01 10:00:04_null_-1_-1_1,2,2_11,21,22_null_null_7
2020-07-01_1_s1_5_2020-07-01 10:00:05_null_-1_-1_null_null_1,2_11,21_7
2020-07-01_2_s2_2_2020-07-01 11:00:03_null_2_21_null_null_null_null_8
2020-07-01_2_s2_1_2020-07-01 11:00:01_null_1_11_null_null_null_null_8
2020-07-01_2_s2_9_2020-07-01 11:00:02_null_2_22_null_null_null_null_8
2020-07-01_1_s3_1_2020-07-01 12:00:01_null_3_31_4_41_null_null_7
2020-07-01_1_s3_1_2020-07-01 12:00:02_null_-1_-1_3_31_5_51_7
2020-07-01_1_s3_2_2020-07-01 12:00:03_null_-1_-1_null_null_6_61_7
2020-07-01_3_s4_2_2020-07-01 23:59:59_null_2_21_null_null_null_null_9
2020-07-02_3_s4_3_2020-07-02 00:00:01_null_-1_-1_null_null_null_null_9
2020-07-02_4_s5_2_2020-07-02 08:00:01_手机_-1_-1_null_null_null_null_9
2020-07-02_4_s5_1_2020-07-02 08:00:02_"tv_-1_-1_null_null_null_null_9
2020-07-02_5_s6_1_2020-07-02 09:00:01_null_-1_-1_null_null_null_null_9
""".splitlines()

CLUSTERED_PRODUCTS = [
    100 * category + number for category in (1, 2, 3) for number in range(8)
]

EDGE_CASE_TIMES = [
    *(
        "",
        "null",
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10T02:00:00",
        "2024/03/10 02:00:00",
    ),
    *(
        "2024-03-10 02:00",
        "2024-03-10 02:00:00.250",
        "2024-03-10 02:00:00\n",
        " 2024-03-10 2:00:00",
    ),
    *(
        "0000-01-01 00:00:00",
        "0001-01-01 12:00:00",
        "1582-10-10 00:00:00",
        "1969-12-31 23:59:59",
    ),
    *("1970-01-01 00:00:18", "9999-12-31 23:59:59"),
]
EDGE_CASE_LISTS = [
    "",
    ",",
    ",,1",
    "1,,2",
    "1,2,,",
    "01, 1,1 ",
    "-1,null",
    "NULL",
    "x,2,2",
    "～,\U0001f600",
]
EDGE_CASE_SESSIONS = ["", "null", " s1", "S1", "～", "\U0001f600"]
EDGE_CASE_KEYWORDS = [
    "tv",
    "TV",
    "  tv   set ",
    "tv set",
    "NULL",
    "",
    "  ",
    "a\tb",
    '"q,',
    "手机",
    "é",
    "é",
    "x" * 3000,
]


def action(
    seq: int,
    session_id: str = "s",
    page_id: int = 1,
    second: int | None = None,
    **fields: object,
) -> dict:
    """Build a page view row timestamped ``second`` seconds after ``START``. ``second`` defaults to ``seq``."""
    ts = str(START + timedelta(seconds=seq if second is None else second))
    null_sentinels = dict.fromkeys(FIELD_NAMES, "null") | {
        "click_category_id": -1,
        "click_product_id": -1,
    }
    page_view = {
        "seq": seq,
        "session_id": session_id,
        "page_id": page_id,
        "action_date": ts[:10],
        "action_time": ts,
    }
    return null_sentinels | {"user_id": 1, "city_id": 1} | page_view | fields


def make_page_sessions(*sessions: Sequence[int]) -> list[dict]:
    """Build page view rows with one session per list of page IDs."""
    page_views = [(f"s{i}", page) for i, pages in enumerate(sessions) for page in pages]
    return [
        action(seq, session_id, page)
        for seq, (session_id, page) in enumerate(page_views)
    ]


def make_clustered_clicks() -> list[dict]:
    """Build click sessions that each stay within one of three categories, plus a few cross-category sessions."""
    rng = random.Random(2)
    sessions = [
        [100 * (i % 3 + 1) + rng.randrange(8) for _ in range(6)] for i in range(90)
    ]
    sessions += [rng.sample(CLUSTERED_PRODUCTS, 3) for _ in range(5)]
    clicks = [
        (f"s{i}", product)
        for i, products in enumerate(sessions)
        for product in products
    ]
    return [
        action(
            seq, session_id, click_category_id=product // 100, click_product_id=product
        )
        for seq, (session_id, product) in enumerate(clicks)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "visit_actions"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def write_file(path: Path, rows: Sequence[dict], table: str = "visit_actions") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name in SCHEMAS:
        write_file(data_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(data_dir)


def write_log(log_dir: Path, files: dict[str, Sequence[str]]) -> str:
    log_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (log_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(log_dir)


@cache
def odd_tables(seed: int = 1, size: int = 900) -> dict[str, list[dict]]:
    """Generate small tables with malformed values, time gaps exactly at the thresholds, and one skewed session."""
    rng = random.Random(seed)
    actions = []
    for seq in rng.sample(range(-50, 10 * size), size):
        actions.append(
            rng.choice(actions) | {"seq": seq}
            if actions and rng.random() < 0.05
            else _make_edge_case_action(rng, seq)
        )

    deliveries = []
    for _ in range(size // 4):
        existing = rng.choice(actions[: size // 6])
        new_row = _make_edge_case_action(rng, rng.randrange(10 * size, 10 * size + 40))
        field = rng.choice(FIELD_NAMES)
        row = rng.choice(
            [
                existing,
                existing | {field: new_row[field]},
                new_row | {"seq": existing["seq"]},
                new_row,
            ]
        )
        deliveries.append(
            row | {"delivered_at": datetime(2024, 4, 1, rng.randrange(3), tzinfo=UTC)}
        )

    paths = [
        "1,2,3,4",
        "1,2,1,2",
        "1,1",
        "1",
        "",
        None,
        "1, 2,3,4",
        "01,2,,3,4,",
        "x,1,2",
        "-5,1",
        "+1,2",
        "1,99",
    ]
    watched_ids = ["1", "01", "+1", "2", " 2", "", None, "-1", "x", "99", "9" * 30, "2"]
    return {
        "visit_actions": actions,
        "action_deliveries": deliveries,
        "target_paths": [
            {"path_id": path_id, "page_list": pages}
            for path_id, pages in enumerate(paths)
        ],
        "watched_categories": [
            {"list_name": name, "category_id": raw_id}
            for name in "aA"
            for raw_id in watched_ids
        ],
    }


def _make_edge_case_action(rng: random.Random, seq: int) -> dict:
    def maybe_edge_case(
        edge_cases: Sequence, default: object, probability: float = 0.12
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_id_list(max_id: int) -> str | None:
        return maybe_edge_case(
            [*EDGE_CASE_LISTS, None],
            ",".join(str(rng.randint(1, max_id)) for _ in range(rng.randint(1, 4))),
            0.25,
        )

    is_crawler = rng.random() < 1 / 3
    step = rng.randrange(9)
    gap_seconds = rng.choice([0, 1800, 1801, 3601]) + rng.choice(
        [0, 0, 86400, 604800, 2 * 604800]
    )
    row = action(
        seq,
        (
            "crawler"
            if is_crawler
            else maybe_edge_case(EDGE_CASE_SESSIONS, f"s{rng.randrange(25)}")
        ),
        maybe_edge_case([1, 9, -5, 2**63 - 1], step + 1, 0.2),
        step * rng.randrange(2) + gap_seconds * rng.randrange(2),
        user_id=7 if is_crawler else rng.randint(1, 6),
        city_id=rng.choice([1, 2, -1, None]),
        search_keyword=maybe_edge_case(
            EDGE_CASE_KEYWORDS, rng.choice(["null", None]), 0.3
        ),
        click_category_id=rng.choice([-1, None, rng.randint(1, 4), rng.randint(0, 14)]),
        click_product_id=maybe_edge_case([-1, None], rng.randint(1, 12)),
    )
    for action_type in ("order", "pay"):
        if rng.random() < 0.45:
            row |= {
                f"{action_type}_category_ids": make_id_list(5),
                f"{action_type}_product_ids": make_id_list(12),
            }
    row["action_time"] = maybe_edge_case(EDGE_CASE_TIMES, row["action_time"])
    row["action_date"] = maybe_edge_case(
        [ts[:10] for ts in EDGE_CASE_TIMES], row["action_date"]
    )
    return row
