"""Small synthetic test tables covering ties, boundary values, nulls and malformed text.

Values are sampled from short lists, so keys collide and timestamps fall exactly on the jobs' boundaries.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from coinweir.schemas import FUNDS

BASE_TIMESTAMPS = [
    datetime(2024, 5, 5, 1, 30),
    datetime(2024, 6, 7),
    datetime(2024, 11, 3, 4),
    datetime(2025, 3, 9, 5),
    datetime(2025, 4, 1),
    datetime(2025, 5, 1),
    datetime(2025, 5, 15),
    *(datetime(2025, 5, 29) + timedelta(days=days) for days in range(10)),
]
TIME_OFFSETS = [
    timedelta(milliseconds=ms)
    for ms in (0, 0, 0, 1, -1, 900_000, 3_599_999, 3_600_000, 3_600_001, 7_200_000)
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "T12",
    "2025",
    "2025-02-30T00:00:00Z",
    "20250101T240000",
    "2025-06-01 10:00:00",
    "20250601T100000\n",
]
NUMERIC_STRINGS = [
    "0.15",
    "-0.15",
    "0.35",
    "-0.35",
    "0",
    "-0.0",
    " 0.5 ",
    "+.25",
    "1e-2",
    "0.7",
    "-0.61",
    "1e999",
    "NaN",
    "-",
    "",
    "1d",
    None,
]
DOUBLES = [
    0.15,
    -0.35,
    0.0,
    -2.5,
    1.0,
    1.0,
    2.5,
    40.25,
    59.75,
    99.5,
    1e6,
    nan,
    inf,
    -inf,
    None,
]
TEXTS = [
    "a",
    "a",
    "b",
    "A",
    "a ",
    " ",
    "",
    "é",
    "😀",
    "￮",
    'say "hi", \\ ok',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "#x",
    "null",
    None,
]
TICKERS = [
    "CRYPTO:a",
    "CRYPTO:a",
    "CRYPTO:BTC",
    "CRYPTO:BTC",
    "COIN",
    "COIN",
    "FOREX:USD",
    "FOREX:USD",
    "CRYPTO:",
    "😀",
    "￮",
    "",
    None,
]
LABELS = [
    "Bearish",
    "Somewhat-Bearish",
    "Neutral",
    "Somewhat-Bullish",
    "Bullish",
    " neutral",
    "Somewhat_Bullish",
    "\tBullish",
    "",
    None,
]
IDS = [
    1,
    1,
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    11,
    12,
    13,
    0,
    -7,
    999,
    1000,
    2**31,
    2**62,
    None,
]


class _EdgeCaseGenerator(random.Random):
    def time(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS)

    def time_text(self) -> str | None:
        timestamp = self.time()
        return self.choice(
            [
                timestamp.strftime("%Y%m%dT%H%M%S"),
                timestamp.isoformat(),
                timestamp.isoformat(timespec="milliseconds") + "Z",
                timestamp.isoformat(timespec="milliseconds") + "999999Z",
                (timestamp + timedelta(hours=14)).isoformat() + "+14:00",
                (timestamp - timedelta(minutes=570)).isoformat() + "-09:30",
                self.choice(INVALID_TIMESTAMPS),
            ]
        )

    def epoch_text(self) -> str | None:
        seconds = str(int((self.time() - datetime(1970, 1, 1)).total_seconds()))
        return self.choice(
            [None] * 8 + [seconds] * 3 + [seconds + "000", "", "-5", " 1"]
        )

    def some(self, factory, max_size: int = 5) -> list | None:
        if self.random() < 0.08:
            return None
        return [
            None if self.random() < 0.08 else factory()
            for _ in range(self.randint(0, max_size))
        ]

    def texts(self, *names: str) -> dict:
        return {name: self.choice(TEXTS) for name in names}

    def doubles(self, *names: str) -> dict:
        return {name: self.choice(DOUBLES) for name in names}

    def article(self) -> dict:
        return {
            **self.texts("title", "summary", "source"),
            "url": self.choice(
                [None, "", "hot", "hot", "hot"] + [f"u{self.randrange(500)}"] * 10
            ),
            "time_published": self.time_text(),
            "overall_sentiment_score": self.choice(DOUBLES[:6] + DOUBLES[-4:]),
            "overall_sentiment_label": self.choice(LABELS),
            "topics": self.some(
                lambda: {
                    "topic": self.choice(TEXTS),
                    "relevance_score": self.choice(NUMERIC_STRINGS),
                }
            ),
            "ticker_sentiment": self.some(self.ticker_entry, 7),
        }

    def ticker_entry(self) -> dict:
        return {
            "ticker": self.choice(TICKERS),
            "relevance_score": self.choice(NUMERIC_STRINGS),
            "ticker_sentiment_score": self.choice(NUMERIC_STRINGS),
            "ticker_sentiment_label": self.choice(LABELS),
        }

    def snapshot(self) -> dict:
        def make_constituent() -> dict:
            return {
                "id": self.choice(IDS),
                **self.doubles("weight"),
                **self.texts("name", "symbol", "url"),
            }

        return {
            **self.doubles("value_24h_percentage_change"),
            "value": self.choice([self.uniform(90, 110), self.choice(DOUBLES)]),
            "last_update": self.time_text(),
            "update_time": self.time_text(),
            "constituents": self.some(make_constituent, self.choice([2, 4, 40])),
        }

    def reading(self) -> dict:
        epoch = self.epoch_text()
        return {
            "value": self.choice(
                [0, 19, 20, 39, 40, 41, 50, 59, 60, 79, 80, 100, 101, -1, 2**31, None]
            ),
            **self.texts("value_classification"),
            "update_time": self.time_text(),
            "epoch_seconds": epoch,
            "timestamp": epoch,
        }

    def coin(self) -> dict:
        def make_contract() -> dict:
            address = self.choice([" 0X{} ", "0x{}", "0xÉ{}", "0xé{}", " "]).format(
                self.randrange(150)
            )
            platform = self.choice(
                [None, {"coin": None}]
                + [{"coin": {"id": self.choice(["1", "2", None])}, "name": "n"}] * 4
            )
            return {
                "contract_address": self.choice([address] * 5 + [None]),
                "platform": platform,
            }

        tags = self.choice(
            [
                None,
                [],
                [None],
                [""],
                ["", "x"],
                ["x", None, "y", "x"],
                ["x,y"],
                ["x"],
                ["x"],
                ["x"],
            ]
        )
        return {
            "id": self.choice([self.choice(IDS), self.randrange(100, 140)]),
            **self.choice(
                [{"name": "a", "symbol": "a"}] * 3
                + [self.texts("name", "symbol", "slug", "notice")]
            ),
            **dict.fromkeys(("tags", "tag_names", "tag-names"), tags),
            "date_added": self.choice([self.time_text(), "1969-12-31T23:59:59.9999Z"]),
            "platform": self.choice(
                [None, {"id": self.choice([None, "", "01", "1", "-7"])}]
                + [{"id": str(self.randrange(100, 141)), "token_address": "0x1"}] * 6
            ),
            "contract_address": self.some(make_contract, 3),
        }

    def category(self) -> dict:
        return {
            **self.texts("id", "name", "title"),
            **self.doubles("market_cap", "volume", "avg_price_change"),
            "num_tokens": self.choice([None, 0, 1, 5, 2**40]),
            "last_updated": self.time_text(),
        }

    def total(self) -> dict:
        day = self.choice(
            [f"2025-06-0{self.randint(1, 7)}"] * 12
            + ["2025-6-1", "2025-02-30", "2025-06-01 ", "", None]
        )
        return {
            "trade_date": day,
            "date": day,
            **self.doubles("total_net_inflow", "cum_net_inflow", "totalNetInflow"),
        }

    def flow_file(self) -> str:
        def make_line() -> str:
            day = self.choice(
                [f"{self.randint(3, 28):0{self.randint(1, 2)}} Jun 2025"] * 8
                + ["31 Jun 2025", "4 jun 2025", "Total", ""]
            )
            return ",".join(
                [
                    day,
                    *(
                        self.choice(NUMERIC_STRINGS[:-1])
                        for _ in range(self.choice([0, 3, 12, 12, 14]))
                    ),
                ]
            )

        header = self.choice([",".join(["Date", *FUNDS, "Total"])] * 5 + [make_line()])
        return self.choice(["\n", "\r\n"]).join(
            [header, *(make_line() for _ in range(self.randint(0, 12))), ""]
        )

    def flow_page(self) -> str:
        cells = [
            "(1,012.5)",
            "(note)",
            "-",
            "",
            "&nbsp;<b>(3)</b> ",
            "&amp;lt;",
            "a, &quot;b&quot;",
            "&#45;",
            "(4",
            "\n7\n",
        ]

        def make_row() -> str:
            tag = self.choice(["td", "td", "TD", "th"])
            return (
                "<tr>"
                + "".join(
                    f"<{tag} x=1>{self.choice(cells)}</{tag}>"
                    for _ in range(self.randint(0, 4))
                )
                + "</TR>"
            )

        return "".join(
            f"<table><tbody>{''.join(make_row() for _ in range(5))}</tbody></table>"
            for _ in range(self.randint(0, 2))
        )

    def deliveries(self, factory, count: int) -> list[dict]:
        rows = []
        for fetch_id in self.sample(range(10 * count), count // 3):
            fetched_at = self.time() + timedelta(microseconds=self.choice([0, 0, 1]))
            for item_no in range(1, self.randint(2, 6)):
                row = {
                    "fetch_id": fetch_id,
                    "item_no": item_no,
                    "fetched_at": fetched_at,
                    **factory(),
                }
                rows += [row] * self.choice([1] * 9 + [3])
        self.shuffle(rows)
        return rows

    def body(self, feed: str) -> str:
        factories = {
            "fear_greed": self.reading,
            "index": self.snapshot,
            "coins": self.coin,
            "news": self.article,
            "etf": self.total,
        }
        records = [
            factories.get(feed, self.category)() for _ in range(self.randint(1, 4))
        ]
        payload_variants = (
            [records] * 8
            + [records[0]] * 4
            + [dict(enumerate(records))] * 2
            + [[*records, "{}"], [*records, None], [], {}, None, "[]", 7]
        )
        payload = self.choice(payload_variants)
        key = self.choice(["feed", "feeds"]) if feed == "news" else "data"
        status = {
            "timestamp": self.time_text(),
            "error_code": "0",
            "elapsed": self.choice([3, "3", 1.5, True]),
        }
        document = self.choice(
            [{"feed": None, key: payload, "status": status}, {key: payload}] * 4
            + [payload, {"status": None}]
        )
        text = json.dumps(
            document, indent=self.choice([None, 2]), ensure_ascii=self.random() < 0.5
        )
        text = (
            text.replace(": NaN", ': "1.5"')
            .replace(": -Infinity", ": true")
            .replace(": Infinity", ": [1]")
        )
        return self.choice(
            [text] * 24
            + [f"\n {text} \r\n", text[:-1], text + "]", text + text, f"{text}, 1", ""]
        )

    def landed_file(self, file_index: int) -> dict:
        feed = self.choice(
            [
                "fear_greed",
                "index",
                "index",
                "categories",
                "coins",
                "news",
                "news",
                "etf",
                "other",
            ]
        )
        folder = self.choice(["daily"] * 5 + ["history"] * 3 + ["old"])
        name = self.choice(
            [
                "historical_2025-06-01",
                "historical 2025-02-30 2025-03-01",
                "historical=a%20+b:c",
                "x.json.y",
            ]
        )
        path = f"raw/{feed}/{folder}/{name}_{file_index}{self.choice(['.json'] * 10 + ['.JSON', '.json.tmp'])}"
        return {
            "path": path,
            "feed": feed,
            "folder": folder,
            "modified_at": self.time(),
            "body": self.body(feed),
        }

    def lake_file(self, file_index: int, feed: str, folder: str, snapshot: str) -> dict:
        path = f"lake/{feed}/{folder}/{snapshot}/{file_index}{self.choice(['.parquet'] * 4 + ['.PARQUET', '_SUCCESS'])}"
        return {
            "path": path,
            "feed": feed,
            "folder": folder,
            "snapshot_name": snapshot,
            "modified_at": self.time(),
            "size_bytes": file_index,
        }

    def lake_row(self) -> dict:
        nanos = (self.time() - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000
        return {
            "snapshot_name": self.choice(["s1", "s2", "S3"]),
            "id": self.choice(IDS[:5] + IDS[-3:]),
            **self.doubles("weight", "index_value"),
            **self.texts("name", "symbol"),
            "url": str(self.random()),
            "last_update": self.choice(
                [nanos] * 6 + [nanos + 999_999, nanos + 1, -1, None]
            ),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    raw_files = [gen.landed_file(i) for i in range(330)]
    snapshots = [
        (file["feed"], file["folder"], file["path"].split("/")[-1][:-5])
        for file in raw_files
    ]
    snapshots += [("index", "daily", name) for name in ("s1", "s2", "S3")] * 30
    lake_files = [gen.lake_file(i, *gen.choice(snapshots)) for i in range(300)]
    # Two snapshots share the latest modification time, so the path has to break the tie.
    lake_files += [
        {
            **gen.lake_file(0, "index", "daily", name),
            "path": f"{name}.parquet",
            "modified_at": datetime(2025, 7, 1),
        }
        for name in ("s2", "S3")
    ]
    return {
        "raw_files": raw_files,
        "news_articles": gen.deliveries(gen.article, 600),
        "index_snapshots": [
            {"fetch_id": fetch_id, "fetched_at": gen.time(), **gen.snapshot()}
            for fetch_id in gen.sample(range(999), 200)
        ],
        "fear_greed_readings": gen.deliveries(gen.reading, 300),
        "coin_records": gen.deliveries(gen.coin, 300),
        "category_records": gen.deliveries(gen.category, 200),
        "etf_totals": gen.deliveries(gen.total, 300),
        "etf_flow_files": [
            {
                "file_id": file_id,
                "fetched_at": gen.choice(BASE_TIMESTAMPS[:3]),
                "body": gen.flow_file(),
            }
            for file_id in range(15)
        ],
        "etf_flow_pages": [
            {"page_id": page_id, "fetched_at": gen.time(), "html": gen.flow_page()}
            for page_id in range(15)
        ],
        "lake_files": lake_files,
        "index_lake": [gen.lake_row() for _ in range(400)],
    }
