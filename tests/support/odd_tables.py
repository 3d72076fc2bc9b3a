"""Small random tables dominated by edge cases. All text is synthetic, and much of it is malformed.

Keys have low cardinality so that joins find matches. Timestamps cluster around half-hour intervals
so that they fall exactly on, just before and just after every boundary.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import tables as make
from trueup.sources.schemas import SIZE_COLUMNS

MAX_LONG = 2**63 - 1

CUSTOMERS = (0, 1, 2, 3, 5, 7, 10, 11, -4, MAX_LONG)
SPACES = (0, 1, 2, 7, 10, -1)
POLICIES = ("default", "default", "small", "tiny", "open", "Default", "unknown", None)

# Integer format strings. Only the first seven produce parseable values.
INTEGER_FORMATS = (
    *("{}", "0{}", "+{}", " {}", "{} ", "\t{}\n", "\x0b{}\r"),
    *(
        "{}.0",
        "{}e0",
        "x{}",
        "{}L",
        "{}\x00",
        "\xa0{}",
        "{0}_{0}",
        "",
        "-",
        "\u0667",
        "9" * 20,
    ),
)

_NAMES = ("a", "A", "a ", "b,c", 'say "hi"', "x/y", "\xe9", "e\u0301", "\\", "n" * 500)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = lambda *options: self._random.choice(options)
        space_keys = [
            (self._pick(*CUSTOMERS[1:]), self._pick(*SPACES)) for _ in range(22)
        ]
        self._assets = {}
        for index in range(160):
            customer, space = self._pick(*space_keys)
            prefix = f"{self._spelled(customer, 0.1)}/{self._spelled(space, 0.1)}"
            self._assets[f"{prefix}/{self._pick(*_NAMES)}{index % 9}"] = (
                customer,
                space,
            )
        self._assets |= {
            "": (1, 1),
            "7": (7, 7),
            "7/1": (7, 1),
            "7/": (7, 1),
            "/7/a": (7, 7),
        }

    def rows(self) -> dict[str, list[dict]]:
        return {
            "images": [self._image(asset_id) for asset_id in self._most_assets()],
            "image_storage": [
                self._measured(asset_id) for asset_id in self._most_assets()
            ],
            "adjuncts": self._with_copies([self._adjunct() for _ in range(150)]),
            "entity_counters": self._counters(),
            "customer_storage": self._with_copies([self._stored() for _ in range(70)]),
            "storage_changes": self._with_copies(
                [self._change(3 * n - 9) for n in range(260)]
            ),
            "storage_export": [
                line
                for name in ("a.csv", "B.csv", "\U0001f4be.csv", "\uff5a.csv")
                for line in make.make_export_lines(
                    name, *(self._line() for _ in range(60))
                )
            ],
            "published_metrics": self._with_copies(
                [self._metric() for _ in range(500)]
            ),
            "storage_policies": [
                make.make_policy("default", 12, None),
                make.make_policy("small", None, 1500),
                make.make_policy("tiny", 0, 300),
                make.make_policy("open", None, None),
            ],
            "orders": [
                {"o_orderkey": key, "o_totalprice": self._price()} for key in range(40)
            ],
            "lineitem": [
                {
                    "l_orderkey": self._random.randrange(5, 50),
                    "l_extendedprice": self._price(),
                }
                for _ in range(70)
            ],
        }

    def _sometimes(
        self, edge_case: object, default: object, probability: float = 0.1
    ) -> object:
        return edge_case if self._random.random() < probability else default

    def _spelled(self, number: int, probability: float) -> str:
        return self._sometimes(self._pick(*INTEGER_FORMATS), "{}", probability).format(
            number
        )

    def _most_assets(self) -> list[str]:
        return self._random.sample(list(self._assets), len(self._assets) * 4 // 5)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.choices(rows, k=len(rows) // 6)
        return self._random.sample(rows, len(rows))

    def _time(self, days: int = 0) -> datetime:
        minutes = 30 * self._random.randrange(-3, 4)
        return make.now_plus(
            days=days, minutes=minutes, microseconds=self._pick(0, 0, 0, 1, -1)
        )

    def _keys(self, asset_id: str) -> dict:
        customer, space = self._assets[asset_id]
        return {
            "asset_id": asset_id,
            "customer_id": self._sometimes(
                self._pick(None, None, 12, *CUSTOMERS[:2]), customer
            ),
            "space_id": self._sometimes(self._pick(None, None, *SPACES[:2]), space),
        }

    def _size(self) -> int | None:
        return self._sometimes(
            2**40, self._pick(None, None, 0, -1, 100, 100, 700), 0.01
        )

    def _sizes(self) -> dict:
        return {column: self._size() for column in SIZE_COLUMNS}

    def _image(self, asset_id: str) -> dict:
        days = self._pick(0, 0, 0, 0, -31, -92, -335, -365, -30_000, 40)
        return self._keys(asset_id) | {
            "created_at": self._sometimes(None, self._time(days)),
            "media_type": self._pick("image/png", "IMAGE/PNG", "audio/mpeg", "", None),
            "width": self._pick(None, 0, -5, 10, 300, 2**31 - 1),
            "height": self._pick(None, 0, 10, 200, 2**31 - 1),
        }

    def _measured(self, asset_id: str) -> dict:
        last_checked = self._sometimes(None, self._time())
        return self._keys(asset_id) | self._sizes() | {"last_checked": last_checked}

    def _adjunct(self) -> dict:
        return make.make_adjunct(
            self._sometimes(
                self._pick(None, "99/1/gone", "1/99/gone"), self._pick(*self._assets)
            ),
            self._pick("https://example.org/a", "https://example.org/b", " ", "", None),
            adjunct_name=self._pick("captions", None),
            adjunct_size=self._size(),
            created_at=self._sometimes(None, self._time(), 0.4),
        )

    def _counters(self) -> list[dict]:
        pick, owners = self._pick, (*CUSTOMERS, 13)
        spaces = (self._spelled(pick(*SPACES), 0.3) for _ in range(60))
        customers = (
            self._spelled(pick(*CUSTOMERS, 12, 13, 14, 15, 16), 0.5) for _ in range(40)
        )
        keys = [
            *(("space-images", scope, pick(*owners)) for scope in spaces),
            *(("customer-images", scope, pick(0, 0, 7)) for scope in customers),
            *(
                (kind, scope, 1)
                for kind in ("space", "Space-Images", "")
                for scope in ("1", "zz")
            ),
        ]
        return [
            make.make_counter(*key, self._pick(0, 0, None, -3, 1, 5))
            for key in dict.fromkeys(keys)
        ]

    def _stored(self) -> dict:
        values = self._pick((0, None), (0, 0, 0, None, -2, 1, 3, 100, 2000))
        return make.make_storage_total(
            self._pick(*CUSTOMERS, *CUSTOMERS, 13, 14, 15),
            self._pick(None, None, None, *SPACES),
            *(self._pick(*values) for _ in range(5)),
            policy=self._pick(*POLICIES),
            calculated=self._sometimes(
                None, self._time(self._pick(3, -7, -30, -90, -700))
            ),
        )

    def _change(self, change_id: int) -> dict:
        op = self._sometimes(
            "Delete", self._pick("insert", "update", "update", "delete"), 0.03
        )
        ts = self._time(self._sometimes(-30_000, self._pick(0, 0, 1, 2, 7, 9), 0.02))
        new_asset_keys = {"asset_id": "77/1/new", "customer_id": 77, "space_id": 1}
        keys = self._keys(self._pick(*list(self._assets)[-60:]))
        return self._sometimes(new_asset_keys, keys, 0.02) | {
            "change_id": change_id,
            "change_type": op,
            "old_sizes": (
                None if op == "insert" else self._sometimes(None, self._sizes())
            ),
            "new_sizes": (
                None if op == "delete" else self._sometimes(None, self._sizes())
            ),
            "changed_at": ts,
            "received_at": ts
            + timedelta(0, self._pick(-5, 1, 3600, 86_400), self._pick(0, 1)),
        }

    def _line(self) -> str:
        edge_case_timestamp = self._pick(
            *("", "2024-02-30 01:02:03.000004+00", "2024-05-04 24:00:00.000000+00"),
            *("2024-05-04 02:47:13+00", "2024-05-04T02:47:13.056079+00", "1969-12-31"),
            *("2024-05-04 02:47:13.056079+01", "1969-12-31 23:59:59.999999+00"),
        )
        keys = self._keys(self._pick(*self._assets))
        numbers = (keys["customer_id"], keys["space_id"], *self._sizes().values())
        fields = [
            keys["asset_id"],
            *(
                "" if number is None else self._spelled(number, 0.05)
                for number in numbers
            ),
            self._sometimes(edge_case_timestamp, "2024-02-29 02:47:13.056079+00", 0.2),
        ]
        line = ",".join(map(self._quoted, fields))
        return self._sometimes(
            self._pick("", line[:-20], f"{line},", f'{line}"', f" {line}"), line
        )

    def _quoted(self, field: str) -> str:
        quoted = '"' + field.replace('"', '""') + '"'
        return quoted if set(field) & set(',"') else self._sometimes(quoted, field)

    def _metric(self) -> dict:
        pairs = [
            ("DATABASE_NAME", self._pick("main", "main", "Main", "", None)),
            ("RECALCULATOR_NAME", self._pick("counters", "storage", None)),
            self._pick(
                ("APP_VERSION", "1.0"), ("DATABASE_NAME", "second"), (None, "main")
            ),
        ]
        dimensions = self._random.sample(
            [*make.make_dimensions(*pairs), None], self._pick(0, 2, 4, 4, 4)
        )
        return make.make_metric(
            self._sometimes(10**12, self._pick(0, 0, -3, 4, 5, 9, 30), 0.05),
            self._time(self._random.randrange(-24, 0)),
            metric_name=self._pick("SpaceTotalDelta", "spacetotaldelta"),
            dimensions=self._sometimes(None, dimensions, 0.05),
        )

    def _price(self) -> float | None:
        invalid = (None, float("nan"), float("inf"), 1e12 + 1, -1e300)
        return self._pick(
            *invalid, 0.0, 0.125, -0.125, 1.005, 2.675, 0.0049999999, 19.99, 1e12
        )
