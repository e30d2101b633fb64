"""Test each exact analysis and quality check against hand-computed results, covering ties, nulls and boundary values."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from coinweir.catalog import get_all_queries, get_package_queries
from tests.builders import serialize_body, at, with_fetch_metadata, write_tables
from tests.compare import assert_rows_equal, collect_tuples

FEBRUARY = date(2025, 2, 1)
JAN_10_EPOCH_NANOS = 1736467200 * 10**9


def jan_date(day: int) -> date:
    return date(2025, 1, day)


def jan_timestamp(day: int, hhmmss: str = "000000") -> str:
    return f"202501{day:02}T{hhmmss}"


def snapshot(
    time: str | None, value: float | None = None, *coins: tuple | None
) -> dict:
    fields = "id", "weight", "name", "symbol"
    return {
        "last_update": time,
        "value": value,
        "constituents": [coin and dict(zip(fields, coin)) for coin in coins],
    }


def make_closing_snapshots(close_by_day: dict[int, float]) -> list[dict]:
    return with_fetch_metadata(
        *(snapshot(jan_timestamp(day), value) for day, value in close_by_day.items())
    )


def mood(time: str, value: int | None) -> dict:
    return {"update_time": time, "value": value}


def article(
    url: str | None,
    time: str | None,
    *entries: tuple | str,
    score: float | None = None,
    **more,
) -> dict:
    fields = (
        "ticker",
        "ticker_sentiment_score",
        "relevance_score",
        "ticker_sentiment_label",
    )
    sentiments = [dict(zip(fields, entry)) for entry in entries]
    return {
        "url": url,
        "time_published": time,
        "ticker_sentiment": sentiments,
        "overall_sentiment_score": score,
        **more,
    }


def make_articles(ticker: str, day: int, count: int) -> list[dict]:
    return [
        article(
            f"{ticker}{day}/{n}",
            jan_timestamp(day),
            ticker,
            source=(None, "A", "B")[n % 3],
        )
        for n in range(count)
    ]


def topics(*names: str | None) -> list[dict]:
    return [{"topic": name} for name in names]


def total(
    day: int | str, inflow: float | None, cumulative: float | None = None, **more
) -> dict:
    trade_date = day if isinstance(day, str) else jan_date(day).isoformat()
    return {
        "trade_date": trade_date,
        "total_net_inflow": inflow,
        "cum_net_inflow": cumulative,
        **more,
    }


def make_response_rows(
    fetch_id: int, *rows: dict, fetched_at: str = "2025-01-10"
) -> list[dict]:
    return [
        {"fetch_id": fetch_id, "item_no": n, "fetched_at": at(fetched_at), **row}
        for n, row in enumerate(rows, 1)
    ]


def make_flow_files(*files: list[str]) -> list[tuple]:
    return [
        (file_index, at("2025-01-10"), "\n".join(["Date", *lines]))
        for file_index, lines in enumerate(files)
    ]


def make_flow_line(
    day: int, first_flow: float, second_flow: float | str, reported_total: float
) -> str:
    return f"{day} Jan 2025,{first_flow},{second_flow},{'-,' * 9}{reported_total}"


def make_contract(chain_id: str | None, address: str | None) -> dict:
    return {
        "contract_address": address,
        "platform": {"name": "Chain", "coin": {"id": chain_id, "symbol": "CH"}},
    }


def category(category_id: str, time: str, market_cap: float | None) -> dict:
    return {
        "id": category_id,
        "name": "shared",
        "last_updated": time,
        "market_cap": market_cap,
    }


def file(path: str, modified_at: str, content) -> tuple:
    return path, *path.split("/")[:2], at(modified_at), serialize_body(content)


ANALYSIS_CASES = {
    "index_daily_bars": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(jan_timestamp(1), 10),
                snapshot("2025-01-01T01:00:00+01:00", 12),
                snapshot(jan_timestamp(1, "120000"), 0),
                snapshot(jan_timestamp(1, "130000"), 15),
                snapshot(jan_timestamp(1, "235959"), 9),
                snapshot(jan_timestamp(2), 7),
                snapshot(jan_timestamp(2), None),
                snapshot("pending", 99),
            )
        },
        [
            (jan_date(1), 12.0, 15.0, 9.0, 9.0, 3, at("2025-01-01T23:59:59")),
            (jan_date(2), 7.0, 7.0, 7.0, 7.0, 1, at("2025-01-02")),
        ],
    ),
    "index_risk_series": (
        {
            "index_snapshots": [
                *make_closing_snapshots({1: 100, 2: 110, 3: 99, 5: 120}),
                *make_response_rows(9, snapshot("20250201T000000", 60)),
            ]
        },
        [
            (jan_date(1), 100.0, None, None, 100.0, 0.0),
            (jan_date(2), 110.0, 0.1, None, 110.0, 0.0),
            (jan_date(3), 99.0, -0.1, math.sqrt(0.02 * 365), 110.0, -0.1),
            (jan_date(5), 120.0, None, math.sqrt(0.02 * 365), 120.0, 0.0),
            (FEBRUARY, 60.0, None, None, 120.0, -0.5),
        ],
    ),
    "index_membership_changes": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(jan_timestamp(1), None, (1, 5), (2, 3), (2, 4)),
                snapshot(jan_timestamp(2), None, None),
                snapshot(jan_timestamp(4), None, (9, 1)),
                snapshot(jan_timestamp(4), None, (1, 6), (3, None), (None, 1)),
            )
        },
        [
            (jan_date(4), 2, jan_date(1), "left", 4.0),
            (jan_date(4), 3, jan_date(1), "entered", None),
        ],
    ),
    "index_concentration": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(
                    "?",
                    None,
                    (7, 2),
                    (5, 1),
                    (5, 2),
                    (8, 1),
                    (None, 9),
                    (9, 0),
                    (6, math.inf),
                ),
                snapshot(
                    jan_timestamp(1), None, *((coin, 3) for coin in range(12, 0, -1))
                ),
                snapshot(jan_timestamp(1), None, (1, -1)),
            )
        },
        [
            (1, None, 3, 5, 0.4, 1.0, 0.36),
            (2, at("2025-01-01"), 12, 1, 1 / 12, 10 / 12, 1 / 12),
        ],
    ),
    "coin_monthly_weights": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(jan_timestamp(1), None, (1, 99)),
                snapshot(
                    jan_timestamp(1),
                    None,
                    (6, 1),
                    (1, 5),
                    (2, 5),
                    (3, 1),
                    (3, 2),
                    (4, None),
                    (5, math.nan),
                ),
                snapshot(jan_timestamp(2), None, (4, None)),
                snapshot(jan_timestamp(31, "235959"), None, (3, 6), (1, 1)),
                snapshot("20250201T000000", None, (1, 0)),
            )
        },
        [
            (1, jan_date(1), 2, 3.0, 1.0, 5.0, 1, 1.0),
            (2, jan_date(1), 1, 5.0, 5.0, 5.0, 1, 5.0),
            (3, jan_date(1), 2, 4.0, 2.0, 6.0, 1, 6.0),
            (6, jan_date(1), 1, 1.0, 1.0, 1.0, 4, 1.0),
            (1, FEBRUARY, 1, 0.0, 0.0, 0.0, 1, 0.0),
        ],
    ),
    "index_move_attribution": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(jan_timestamp(1), 100, (1, 3), (2, 1)),
                snapshot(jan_timestamp(2), 999, (9, 1)),
                snapshot(
                    jan_timestamp(2), 120, (1, 1), (3, 1), (3, 2), (4, 0), (None, 5)
                ),
                snapshot(jan_timestamp(2, "120000"), 130, (1, 0)),
                snapshot(jan_timestamp(4), 140, (1, 1)),
            )
        },
        [
            (jan_date(2), 1, "held", 75.0, 40.0, -0.35),
            (jan_date(2), 2, "left", 25.0, 0.0, -0.25),
            (jan_date(2), 3, "entered", 0.0, 80.0, 0.8),
        ],
    ),
    "index_tag_exposure": (
        {
            "index_lake": [
                {
                    "id": coin,
                    "weight": weight,
                    "last_update": JAN_10_EPOCH_NANOS + nanos,
                }
                for coin, weight, nanos in [
                    (1, 2, 0),
                    (1, 3, 999_999),
                    (2, 1, 0),
                    (3, 4, 0),
                    (4, None, 0),
                    (None, 1, 0),
                ]
            ],
            "coin_records": [
                *make_response_rows(
                    1,
                    {"id": 1, "tags": ["old"]},
                    {"id": 2, "tags": ["a"]},
                    fetched_at="2025-01-01",
                ),
                *make_response_rows(
                    2,
                    {"id": 1, "tags": ["a", "a", "", None, "b"]},
                    fetched_at="2025-01-10",
                ),
                *make_response_rows(
                    3,
                    {"id": 1, "tags": ["z"]},
                    {"id": 3, "tags": ["z"]},
                    fetched_at="2025-01-10T00:00:00.000001",
                ),
            ],
        },
        [
            (at("2025-01-10"), "a", 2, 4.0),
            (at("2025-01-10"), "b", 1, 3.0),
            (at("2025-01-10"), "(none)", 1, 4.0),
        ],
    ),
    "fear_greed_daily_trend": (
        {
            "fear_greed_readings": with_fetch_metadata(
                mood(jan_timestamp(1, "010000"), 0),
                mood(jan_timestamp(1, "020000"), 50),
                mood(jan_timestamp(1, "020000"), 30),
                mood(jan_timestamp(1, "030000"), 101),
                {**mood(jan_timestamp(2), 100), "epoch_seconds": "1736380800"},
            )
        },
        [
            (jan_date(1), 2, 0, 30, 30, 30.0),
            *((jan_date(day), 0, None, None, 30, 30.0) for day in range(2, 9)),
            (jan_date(9), 1, 100, 100, 100, 40.0),
        ],
    ),
    "fear_greed_regimes": (
        {
            "fear_greed_readings": with_fetch_metadata(
                mood(jan_timestamp(2, "120000"), 20),
                *(
                    mood(jan_timestamp(day), value)
                    for day, value in {
                        1: 19,
                        2: 90,
                        3: 39,
                        4: None,
                        5: 39,
                        6: 40,
                        7: 80,
                    }.items()
                ),
            )
        },
        [
            (jan_date(1), jan_date(1), "Extreme fear", 1, 19, 19),
            (jan_date(2), jan_date(3), "Fear", 2, 20, 39),
            (jan_date(5), jan_date(5), "Fear", 1, 39, 39),
            (jan_date(6), jan_date(6), "Neutral", 1, 40, 40),
            (jan_date(7), jan_date(7), "Extreme greed", 1, 80, 80),
        ],
    ),
    "fear_greed_forward_returns": (
        {
            "fear_greed_readings": with_fetch_metadata(
                mood(jan_timestamp(1), 60),
                mood(jan_timestamp(2), 79),
                mood(jan_timestamp(3), 0),
            ),
            "index_snapshots": make_closing_snapshots({1: 100, 2: 100, 3: 150, 8: 50}),
        },
        [("Greed", 1, 2, 0.25, 0.25, 0.5), ("Greed", 7, 1, -0.5, -0.5, 0.0)],
    ),
    "etf_totals_revisions": (
        {
            "etf_totals": with_fetch_metadata(
                *(
                    total(trade_date, inflow, fetched_at=at(f"2025-01-{fetched}"))
                    for trade_date in (1, "2025-02-30")
                    for fetched, inflow in [
                        ("02", 5),
                        ("03", 9),
                        ("03", 6),
                        ("04", None),
                        ("05", 6),
                        ("06T23:59", 5),
                    ]
                )
            )
        },
        [
            (jan_date(1), 1, at("2025-01-03"), 5.0, 6.0, 2),
            (jan_date(1), 2, at("2025-01-06T23:59"), 6.0, 5.0, 5),
        ],
    ),
    "etf_cumulative_check": (
        {
            "etf_totals": [
                *make_response_rows(
                    1,
                    total(1, 9, 10),
                    total(2, 5, 16),
                    total(4, 1, 999),
                    total(4, 1, 18.01),
                )
                * 2,
                *make_response_rows(
                    2, total(4, 1, 1), total(5, None, 50), total(6, 0, 48)
                ),
            ]
        },
        [
            (1, jan_date(4), jan_date(2), 1.0, 18.01, 1.01),
            (2, jan_date(6), jan_date(5), 0.0, 48.0, -2.0),
        ],
    ),
    "etf_flow_reconciliation": (
        {
            "etf_flow_files": make_flow_files(
                [make_flow_line(1, 9, 9, 18), make_flow_line(4, 1, "n/a", 1)],
                [
                    make_flow_line(1, 1, 2, 3.05),
                    make_flow_line(2, 1, 0, 1.06),
                    make_flow_line(3, 1, 0, 1),
                    "06 Jan 2025,-",
                ],
            ),
            "etf_totals": with_fetch_metadata(
                *map(total, [1, 1, 2, 3, 5, 6], [2.95e6, None, 1e6, 1.06e6, 5e5, 0])
            ),
        },
        [
            (jan_date(1), 3.0, 3.05, 2.95, "match"),
            (jan_date(2), 1.0, 1.06, 1.0, "bad_file_total"),
            (jan_date(3), 1.0, 1.0, 1.06, "mismatch"),
            (jan_date(4), 1.0, 1.0, None, "file_only"),
            (jan_date(5), None, None, 0.5, "feed_only"),
            (jan_date(6), 0.0, None, 0.0, "bad_file_total"),
        ],
    ),
    "etf_fund_flow_trends": (
        {
            "etf_flow_files": make_flow_files(
                [
                    "3 Jan 2025,9,9",
                    *(
                        f"{day} Jan 2025,{flow}"
                        for day, flow in enumerate([1, 2, "-", 3, 0, -1, -2], 1)
                    ),
                ]
            )
        },
        [
            ("IBIT", jan_date(1), 1.0, 1.0, 1.0, 1),
            ("IBIT", jan_date(2), 2.0, 3.0, 3.0, 2),
            ("IBIT", jan_date(4), 3.0, 6.0, 6.0, 3),
            ("IBIT", jan_date(5), 0.0, 6.0, 6.0, 0),
            ("IBIT", jan_date(6), -1.0, 5.0, 5.0, -1),
            ("IBIT", jan_date(7), -2.0, 3.0, 2.0, -2),
        ],
    ),
    "ticker_daily_sentiment": (
        {
            "news_articles": with_fetch_metadata(
                article(
                    "a",
                    jan_timestamp(1),
                    (None, "1"),
                    ("X", "0.15", "1"),
                    ("X", "-1", "1"),
                ),
                article("b", jan_timestamp(1, "235959"), ("X", " -0.15 ", "0.5")),
                article("c", jan_timestamp(1), ("X", "0.9", "0")),
                article("d", jan_timestamp(1), ("X", "n/a", "1")),
                article("e", jan_timestamp(1), ("X", "1", "1")),
                article("e", "pending", ("X", "1", "1")),
                article("f", jan_timestamp(2), "X", "x"),
                article(None, jan_timestamp(1), "X"),
            )
        },
        [
            ("X", jan_date(1), 4, 0.3, 0.05, 2, 1),
            ("X", jan_date(2), 1, None, None, 0, 0),
            ("x", jan_date(2), 1, None, None, 0, 0),
        ],
    ),
    "ticker_rolling_sentiment": (
        {
            "news_articles": with_fetch_metadata(
                article("a", jan_timestamp(1), ("X", "0.2")),
                article("b", jan_timestamp(1), "X"),
                article("c", jan_timestamp(2), ("X", "0.4")),
                article("d", jan_timestamp(2, "000001"), ("X", "0.6"), ("X", "1")),
            )
        },
        [
            ("X", "a", at("2025-01-01"), 0.2, 0, None),
            ("X", "b", at("2025-01-01"), None, 0, None),
            ("X", "c", at("2025-01-02"), 0.4, 2, 0.2),
            ("X", "d", at("2025-01-02T00:00:01"), 0.6, 1, 0.4),
        ],
    ),
    "topic_weekly_share": (
        {
            "news_articles": with_fetch_metadata(
                article("a", jan_timestamp(6), score=0.5, topics=topics("p", "p", "q")),
                article(
                    "b", jan_timestamp(12, "235959"), topics=topics("q", "r", None)
                ),
                article("c", jan_timestamp(7)),
                article("d", jan_timestamp(7), score=-0.1, topics=topics("p")),
                article("e", jan_timestamp(13), score=math.nan, topics=topics("p")),
            )
        },
        [
            (jan_date(6), "p", 2, 0.5, 0.2, 1),
            (jan_date(6), "q", 2, 0.5, 0.5, 1),
            (jan_date(6), "r", 1, 0.25, None, 3),
            (jan_date(13), "p", 1, 1.0, None, 1),
        ],
    ),
    "source_sentiment_bias": (
        {
            "news_articles": with_fetch_metadata(
                *(
                    article(score, jan_timestamp(1), ("X", score), source=source)
                    for source, score in [
                        ("A", "0.6"),
                        ("A", "0.2"),
                        ("B", "0.1"),
                        ("B", "-"),
                        ("C", "0.4"),
                        (None, "1"),
                    ]
                ),
                article("alone", jan_timestamp(2), ("X", "0.5"), source="D"),
            )
        },
        [
            ("A", 2, 0.4, 2, 0.15),
            ("B", 1, 0.1, 1, -0.3),
            ("C", 1, 0.4, 1, 0.1),
            ("D", 1, 0.5, 0, None),
        ],
    ),
    "news_mention_spikes": (
        {
            "news_articles": with_fetch_metadata(
                *make_articles("X", 1, 5)
                + make_articles("X", 29, 5)
                + make_articles("X", 30, 5)
                + make_articles("X", 31, 4),
                *make_articles("Y", 1, 56)
                + make_articles("Y", 2, 6)
                + make_articles("Z", 1, 57)
                + make_articles("Z", 2, 6),
            )
        },
        [
            ("X", jan_date(1), 5, 0, None, 2),
            ("X", jan_date(29), 5, 5, 28.0, 2),
            ("X", jan_date(30), 5, 5, 28.0, 2),
            ("Y", jan_date(1), 56, 0, None, 2),
            ("Y", jan_date(2), 6, 56, 3.0, 2),
            ("Z", jan_date(1), 57, 0, None, 2),
        ],
    ),
    "ticker_co_mentions": (
        {
            "news_articles": with_fetch_metadata(
                *(
                    article(tickers, None, *tickers)
                    for tickers in ("XYY", "YXa", "X", "", "aX", "b")
                )
            )
        },
        [("X", "Y", 2, 4, 2, 0.5, 1.25), ("X", "a", 2, 4, 2, 0.5, 1.25)],
    ),
    # In a three-node star graph, each iteration updates the centre's score s to 0.9 - 0.85 * s, converging to 18/37.
    "ticker_influence_rank": (
        {
            "news_articles": with_fetch_metadata(
                *(
                    article(tickers, None, *tickers)
                    for tickers in ("AB", "BAB", "AC", "CA", "D")
                )
            )
        },
        [
            ("A", 2, 4, 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20),
            *((leaf, 1, 2, 19 / 74 + (1 / 3 - 19 / 74) * 0.85**20) for leaf in "BC"),
        ],
    ),
    "coin_contract_addresses": (
        {
            "coin_records": with_fetch_metadata(
                {"id": 2, "contract_address": [make_contract("1", "older")]},
                {"id": 2},
                {
                    "id": 1,
                    "symbol": "S",
                    "platform": {"token_address": "0xA"},
                    "contract_address": [
                        make_contract("07", "0xA"),
                        None,
                        {"contract_address": "0xa"},
                        make_contract(None, None),
                    ],
                },
            )
        },
        [
            (1, 1, "S", "0xA", "Chain", "07", "CH", True),
            (1, 3, "S", "0xa", None, None, None, False),
            (1, 4, "S", None, "Chain", None, "CH", False),
        ],
    ),
    "coin_platform_lineage": (
        {
            "coin_records": with_fetch_metadata(
                {"id": 1, "platform": {"id": "3"}},
                *(
                    {"id": coin, "platform": {"id": platform_id}}
                    for coin, platform_id in enumerate(
                        [None, "1", "2", "01", "4", "6", "6"], 1
                    )
                ),
            )
        },
        [
            (1, None, "resolved", 1, 0),
            (2, 1, "resolved", 1, 1),
            (3, 2, "resolved", 1, 2),
            (4, None, "broken", None, None),
            (5, 4, "broken", None, None),
            (6, 6, "cycle", None, None),
            (7, 6, "cycle", None, None),
        ],
    ),
    "coin_identity_groups": (
        {
            "coin_records": with_fetch_metadata(
                {
                    "id": 3,
                    "contract_address": [
                        make_contract("1", " 0xA "),
                        make_contract("1", " "),
                    ],
                },
                {"id": 2, "contract_address": [make_contract("1", "0xa")]},
                {
                    "id": 2,
                    "contract_address": [
                        make_contract("1", "é"),
                        make_contract(None, "c"),
                    ],
                },
                {"id": 1, "contract_address": [make_contract("1", "é")]},
                {
                    "id": 4,
                    "contract_address": [
                        make_contract("2", "0xa"),
                        make_contract("1", ""),
                        make_contract("1", "É"),
                    ],
                },
                {"id": 5, "contract_address": [make_contract(None, "c")]},
            )
        },
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "coin_news_coverage": (
        {
            "coin_records": with_fetch_metadata(
                *(
                    {"id": n, "symbol": symbol}
                    for n, symbol in enumerate(["A", "A", "a", None, None])
                )
            ),
            "news_articles": with_fetch_metadata(
                article(
                    "a", jan_timestamp(1), ("CRYPTO:A", "0.5"), ("CRYPTO:A", "1"), "a"
                ),
                article("b", "pending", ("CRYPTO:A", "0.1")),
                article("c", jan_timestamp(2), ("CRYPTO:A", None), ("CRYPTO:", "1")),
            ),
        },
        [
            (0, None, "A", True, 3, 0.3, at("2025-01-02")),
            (1, None, "A", True, 0, None, None),
            (2, None, "a", False, 0, None, None),
            *((coin, None, None, False, 0, None, None) for coin in (3, 4)),
        ],
    ),
    "category_leaderboard": (
        {
            "category_records": with_fetch_metadata(
                category("a", jan_timestamp(9), 10),
                category("a", jan_timestamp(2), 99),
                category("a", jan_timestamp(10), 0),
                category("b", jan_timestamp(1), 10),
                category("c", jan_timestamp(1), 4),
                category("c", "20250201T000000", 6),
                category("a", "20250301T000000", 1),
            )
        },
        [
            (jan_date(1), "a", "shared", 10.0, None, 1, None, None),
            (jan_date(1), "b", "shared", 10.0, None, 1, None, None),
            (jan_date(1), "c", "shared", 4.0, None, 3, None, None),
            (FEBRUARY, "c", "shared", 6.0, None, 1, 3, 0.5),
            (date(2025, 3, 1), "a", "shared", 1.0, None, 1, None, None),
        ],
    ),
    "market_daily_overview": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(jan_timestamp(1, "120000"), 5),
                snapshot(jan_timestamp(1, "120000"), 6),
                snapshot(jan_timestamp(1), 7),
            ),
            "fear_greed_readings": with_fetch_metadata(
                mood(jan_timestamp(2), 100), mood(jan_timestamp(2, "010000"), -1)
            ),
            "etf_totals": with_fetch_metadata(
                total(2, 3), total(2, None), total(9, None)
            ),
            "news_articles": with_fetch_metadata(
                article("a", jan_timestamp(3), score=1),
                article("a", jan_timestamp(4), score=0.2),
                article("b", jan_timestamp(4)),
            ),
        },
        [
            (jan_date(1), 6.0, None, None, 0, None),
            (jan_date(2), None, 100, 3.0, 0, None),
            (jan_date(4), None, None, None, 2, 0.2),
        ],
    ),
    "news_market_context": (
        {
            "news_articles": with_fetch_metadata(
                *map(
                    article,
                    "abcd",
                    [
                        jan_timestamp(1),
                        jan_timestamp(2),
                        jan_timestamp(3),
                        jan_timestamp(3, "000001"),
                    ],
                )
            ),
            "fear_greed_readings": with_fetch_metadata(
                mood(jan_timestamp(2), 1), mood(jan_timestamp(2), 2)
            ),
            "index_snapshots": with_fetch_metadata(
                snapshot(jan_timestamp(2), 5),
                snapshot(jan_timestamp(2), 6),
                snapshot(jan_timestamp(3), 0),
            ),
        },
        [
            ("a", at("2025-01-01"), None, None, 6.0),
            ("b", at("2025-01-02"), 2, 6.0, None),
            ("c", at("2025-01-03"), 2, 6.0, None),
            ("d", at("2025-01-03T00:00:01"), None, None, None),
        ],
    ),
    "sentiment_return_correlation": (
        {
            "news_articles": with_fetch_metadata(
                *(
                    article(f"x{day}", jan_timestamp(day), ("X", str(day % 2)))
                    for day in range(1, 6)
                ),
                *(
                    article(
                        f"y{day}", jan_timestamp(day), ("Y", "0.1"), ("Z", str(day % 2))
                    )
                    for day in range(2, 7)
                ),
            ),
            "index_snapshots": make_closing_snapshots(
                {1: 100, 2: 200, 3: 100, 4: 200, 5: 100, 6: 200}
            ),
        },
        [("X", 1, 5, 1.0), ("Y", 0, 5, None), ("Z", 0, 5, -1.0)],
    ),
}

# The malformed payloads are synthetic test data.
LANDING_FILES = [
    file("etf/daily/b.json", "2025-01-01T23:59", [{"date": "x"}, {"date": None}]),
    file("etf/daily/a.json", "2025-01-01T23:59", [{"date": "x", "Date": 1}]),
    file("etf/daily/c.json", "2025-01-02", "{"),
    file("etf/daily/d.JSON", "2025-01-03", [{}]),
    file("etf/daily/e.json", "2025-01-04", []),
    file(
        "news/daily/n.json",
        "2025-01-03",
        {"feed": [{"topics": [{}, None], "ticker_sentiment": [{}]}]},
    ),
    file("news/history/page.json", "2025-01-09", {"status": {}}),
]

VALIDATION_CASES = {
    "payload_shape_check": (
        {"raw_files": LANDING_FILES},
        [
            ("etf/daily/b.json", "etf", "daily", "ok", 2, 2),
            ("etf/daily/a.json", "etf", "daily", "ok", 1, 1),
            ("etf/daily/c.json", "etf", "daily", "malformed", None, None),
            ("etf/daily/e.json", "etf", "daily", "empty", 0, 0),
            ("news/daily/n.json", "news", "daily", "ok", 1, 2),
            ("news/history/page.json", "news", "history", "no_payload", None, None),
        ],
    ),
    "skip_empty_payloads": (
        {"raw_files": LANDING_FILES[1:]},
        [
            ("etf/daily/a.json", "etf", "daily", 1, 1),
            ("news/daily/n.json", "news", "daily", 1, 2),
        ],
    ),
    "schema_drift_report": (
        {
            "raw_files": [
                *LANDING_FILES[:5],
                file("etf/daily/f.json", "2025-01-05", [{"date": "1"}, {"date": "2"}]),
            ]
        },
        [
            (
                "etf",
                "daily",
                "date",
                "string",
                4,
                3,
                at("2025-01-01T23:59"),
                at("2025-01-05"),
            ),
            (
                "etf",
                "daily",
                "date",
                "null",
                1,
                1,
                at("2025-01-01T23:59"),
                at("2025-01-01T23:59"),
            ),
            (
                "etf",
                "daily",
                "Date",
                "number",
                1,
                1,
                at("2025-01-01T23:59"),
                at("2025-01-01T23:59"),
            ),
        ],
    ),
    "feed_gaps": (
        {"raw_files": LANDING_FILES},
        [("etf", jan_date(2), jan_date(3), 2, 1)],
    ),
    "daily_run_ledger": (
        {"raw_files": LANDING_FILES},
        [
            ("etf", jan_date(1), "etf/daily/b.json", "loaded", 2, 1, 2),
            ("etf", jan_date(2), "etf/daily/c.json", "rejected", 0, 0, 2),
            ("etf", jan_date(3), "etf/daily/c.json", "unchanged", 0, 0, 2),
            ("etf", jan_date(4), "etf/daily/e.json", "empty", 0, 0, 2),
            ("news", jan_date(3), "news/daily/n.json", "loaded", 2, 0, 2),
            ("news", jan_date(4), "news/daily/n.json", "unchanged", 0, 0, 2),
        ],
    ),
    "unloaded_files": (
        {
            "raw_files": LANDING_FILES,
            "lake_files": [
                ("1.parquet", "etf", "daily", "a", at("2025-01-01T23:59"), 1),
                ("2.parquet", "etf", "daily", "b", at("2025-01-01T23:58"), 1),
                ("_SUCCESS", "news", "daily", "n", at("2025-01-09"), 0),
                ("3.parquet", "news", "history", "n", at("2025-01-09"), 1),
            ],
        },
        [
            (
                "etf/daily/b.json",
                "etf",
                "daily",
                at("2025-01-01T23:59"),
                "stale",
                at("2025-01-01T23:58"),
                2,
            ),
            (
                "news/daily/n.json",
                "news",
                "daily",
                at("2025-01-03"),
                "missing",
                None,
                2,
            ),
        ],
    ),
    "missing_field_audit": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(
                    "?",
                    1,
                    (1, 1, "", " "),
                    None,
                    (2, 1, "n"),
                    (2, 1, None, "s"),
                    (None, 1),
                )
            )
        },
        [
            (1, 3, 2, None, "symbol"),
            (1, 4, 2, None, "name"),
            (1, 5, None, None, "both"),
        ],
    ),
    "index_weight_check": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(None, None, (1, 99), None, (None, 0.25), (None, 0.24996)),
                snapshot(None, None, (1, 100.5001)),
                snapshot(None, None, (1, 50), (1, 50)),
                snapshot(None, None, (1, 100), (2, None)),
                {},
            )
        },
        [
            (1, 3, 0, 0, 99.5, True),
            (2, 1, 0, 0, 100.5001, False),
            (3, 2, 0, 1, 100.0, False),
            (4, 2, 1, 0, 100.0, False),
            (5, 0, 0, 0, 0.0, False),
        ],
    ),
    "batch_row_counts": (
        {
            "coin_records": make_response_rows(
                1, {"name": "", "tags": []}, {"platform": {}}
            )
            * 2,
            "etf_totals": make_response_rows(1, {}),
        },
        [
            ("coins", 1, at("2025-01-10"), 4, 2, 3),
            ("etf", 1, at("2025-01-10"), 1, 1, 0),
        ],
    ),
    "time_column_audit": (
        {
            "coin_records": with_fetch_metadata(
                *(
                    {"date_added": text}
                    for text in (
                        None,
                        "",
                        "2025-02-30T00:00:00",
                        jan_timestamp(1),
                        jan_timestamp(3),
                    )
                ),
                *(
                    {"date_added": f"1969-12-31T23:59:59.9999{zone}"}
                    for zone in ("", "Z", "-01:30")
                ),
            )
        },
        [
            ("date_added", "missing", 1, None, None),
            ("date_added", "unreadable", 2, None, None),
            ("date_added", "compact", 2, at("2025-01-01"), at("2025-01-03")),
            ("date_added", "iso_plain", 1, *[at("1969-12-31T23:59:59.999")] * 2),
            ("date_added", "iso_utc", 1, *[at("1969-12-31T23:59:59.999")] * 2),
            ("date_added", "iso_offset", 1, *[at("1970-01-01T01:29:59.999")] * 2),
        ],
    ),
    "feed_freshness": (
        {
            "index_snapshots": with_fetch_metadata(
                snapshot(jan_timestamp(9)),
                snapshot(jan_timestamp(10, "000002")),
                snapshot("?"),
            ),
            "news_articles": [
                *make_response_rows(
                    1,
                    article("a", jan_timestamp(1)),
                    article("b", jan_timestamp(9, "230000")),
                )
                * 2,
                *make_response_rows(
                    2,
                    article("a", jan_timestamp(1)),
                    article("c", jan_timestamp(7)),
                    article("d", "?"),
                ),
            ],
            "etf_totals": [
                *make_response_rows(1, total(1, 1), total(9, 1)),
                *make_response_rows(2, total(5, 1), total("2025-1-9", 1)),
            ],
        },
        [
            ("index", jan_date(10), 2, 43_199.0, 86_400.0, 0, 1),
            ("news", jan_date(10), 2, 131_400.0, 259_200.0, 1, 0),
            ("etf", jan_date(10), 2, 172_800.0, 345_600.0, 1, 0),
        ],
    ),
    "news_label_audit": (
        {
            "news_articles": 2
            * make_response_rows(
                1,
                article("a", None, score=-0.35, overall_sentiment_label="Bearish"),
                article(
                    "a", None, score=-0.15, overall_sentiment_label=" somewhat_BEARISH "
                ),
                article("b", None, ("X", "0.15", None, "Neutral"), ("X", "0.349")),
                article("c", None, ("X", "0,4"), ("X", ".35", None, "Bullish")),
            )
        },
        [
            ("overall", "Bearish", 1, 0, 1, 0, 0),
            ("overall", "Somewhat-Bearish", 1, 0, 0, 1, 0),
            ("ticker", "Somewhat-Bullish", 2, 1, 0, 0, 1),
            ("ticker", "Bullish", 1, 0, 1, 0, 0),
        ],
    ),
    "backfill_progress": (
        {
            "news_articles": [
                *make_response_rows(
                    1,
                    article("a", "20240505T013000"),
                    article("a", jan_timestamp(1)),
                    article("b", None),
                )
                * 2,
                *make_response_rows(2, article("a", "20240505T013001")),
                *make_response_rows(3, article("a", "?")),
            ]
        },
        [
            (1, 3, 1, at("2024-05-05T01:30"), at("2024-05-05T01:29"), True),
            (2, 1, 0, at("2024-05-05T01:30:01"), at("2024-05-05T01:29:01"), False),
            (3, 1, 1, None, None, False),
        ],
    ),
    "backfill_window_coverage": (
        {
            "index_snapshots": with_fetch_metadata(
                *(
                    snapshot(time, 1, (1, 1), None)
                    for time in (
                        "20240607T000000",
                        "20240607T000000",
                        "20240615T235959",
                    )
                ),
                *(
                    snapshot(time, 1, (1, 1))
                    for time in (
                        "20240606T235959",
                        "20250606T235959",
                        "20250607T000000",
                    )
                ),
            )
        },
        [
            (1, at("2024-06-07"), at("2024-06-16"), 3, 2, 3),
            *(
                (
                    n + 1,
                    *(at("2024-06-07") + timedelta(9 * step) for step in (n, n + 1)),
                    0,
                    0,
                    0,
                )
                for n in range(1, 40)
            ),
            (41, at("2025-06-02"), at("2025-06-07"), 1, 1, 1),
        ],
    ),
}

HISTORY_FILENAME_CASES = {
    "merge_history_pages": (
        {
            "raw_files": [
                file(f"news/{name}.json", "2025-01-01", {"feeds": [{"url": "u"}]})
                for name in ("history/1", "daily/2")
            ]
        },
        [("news/history/1.json", None, "u", None, None, None, None, None)],
    ),
    "index_constituents_history": (
        {
            "raw_files": [
                file(
                    "index/history/1.json",
                    "2025-01-01",
                    [{"value": 9, "constituents": [{"id": 1}]}],
                )
            ]
        },
        [("index/history/1.json", None, 1, None, None, None, 9.0, None)],
    ),
}

EXAMPLES = ANALYSIS_CASES | VALIDATION_CASES | HISTORY_FILENAME_CASES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    """Run the example queries concurrently, since a single small query leaves most cores idle."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda name: collect_tuples(
                    get_all_queries()[name](spark, data_dirs[name])
                ),
                name,
            )
            for name in data_dirs
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXAMPLES[name][1])


def test_examples_cover_all_exact_analyses_and_quality_checks():
    assert set(ANALYSIS_CASES) == {
        name
        for name in get_package_queries("analytics")
        if not name.startswith("approx_")
    }
    assert set(VALIDATION_CASES) == set(get_package_queries("quality"))
