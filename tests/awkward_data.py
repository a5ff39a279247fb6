"""Generate a small synthetic dataset with frequent ties, nulls, duplicates and extreme values.

Values are sampled from short lists so that keys collide often. The malformed strings are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

INT_MAX = 2**31 - 1
NAN, INFINITY = float("nan"), float("inf")

CUSTOMERS = [str(number) for number in range(1, 41)]
EDGE_CASE_CUSTOMERS = [
    None,
    "",
    " ",
    "1 ",
    " 2",
    "01",
    "x" * 50,
    "y" * 51,
    "q" * 60,
    "\U0001f600" * 50,
    "Ａ",
]
CODES = [f"{number:03d}" for number in range(1, 15)]
EDGE_CASE_CODES = [
    None,
    "",
    "POST",
    "POST ",
    "m",
    "M",
    "001 ",
    "a1",
    "A1",
    "é1",
    "É1",
    "z" * 21,
    "\U0001f600",
    "Ａ",
    "a|b",
]
NAMES = [
    "RED MUG",
    "red mug",
    "X-LARGE 12PK",
    "POTTER'S JUG",
    "CRÈME BOWL",
    "和風mix",
    "ЗИМА cup",
    "a~ b~c",
]
COUNTRIES = ["Norland"] * 4 + ["Sudmark", "norland", "Norland ", "", None]
EDGE_CASE_PRICES = [
    None,
    NAN,
    INFINITY,
    0.0,
    -0.0,
    -2.0,
    0.001,
    2.675,
    99999999.994,
    99999999.995,
    1e300,
]
EDGE_CASE_STORED_PRICES = ["0", "-1", "0.2", "5", "99999999.99"]
EDGE_CASE_SCORES = [None, NAN, -0.1, 1.5, 0.0, -0.0, 1.0, 0.99995, 5e-5]
EDGE_CASE_WEEKS = [None, date(2023, 10, 1)]
RUN_IDS = [f"run-{number}" for number in range(8)]


class _RandomDataGenerator(random.Random):
    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def moment(self, start_date: date, days: int) -> datetime:
        time_of_day = self.choice(
            [timedelta(0), timedelta(hours=12), timedelta(days=1, microseconds=-1)]
        )
        return (
            datetime.combine(start_date, datetime.min.time())
            + timedelta(self.randrange(days))
            + time_of_day
        )

    def near_snapshot(self) -> datetime:
        """Return a timestamp near the start of a month or the end of the 90-day window that begins there."""
        return self.moment(
            date(2023, self.randint(1, 9), 1) + timedelta(self.choice([-1, 0, 89, 90])),
            1,
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    orders = _generate_orders(rng)
    items = _generate_items(rng, orders)
    orders_by_id = {order["order_id"]: order for order in orders}
    sales = [
        orders_by_id[item["order_id"]] | item
        for item in items
        if item["order_id"] in orders_by_id
    ]
    tables = {
        "stored_customers": _generate_customers(rng),
        "stored_products": _generate_products(rng),
        "stored_orders": orders,
        "stored_order_items": items,
        "invoice_lines": _lines(rng, sales),
        "cancelled_lines": _generate_cancellations(rng, sales),
        "model_runs": _generate_model_runs(rng),
        "churn_predictions": _generate_churn_predictions(rng),
        "demand_predictions": _generate_demand_predictions(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"quarantined_items": _generate_quarantined_items(rng, sales)}


def _generate_customers(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "customer_id": customer_id,
            "country": rng.choice([*COUNTRIES, "w" * 300]),
            "first_purchase": rng.choice([None, date(2022, 1, 1), date(2023, 6, 1)]),
            "created_at": rng.choice(
                [
                    None,
                    datetime(2023, 9, 24, 2, 30),
                    datetime(1969, 12, 31, 23, 59, 59, 5),
                ]
            ),
        }
        for customer_id in [*CUSTOMERS[:30], "1 ", "q" * 60]
    ]


def _generate_products(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "stock_code": code,
            "description": rng.choice(["Red Mug", "", " padded ", "long " * 9_000]),
            "unit_price": rng.choice([None, Decimal("1.00"), Decimal("99999999.99")]),
            "is_active": rng.choice([None, True, False]),
            "created_at": rng.choice([None, datetime(2022, 1, 1)]),
        }
        for code in [*CODES[:9], "001 ", "\U0001f600"]
    ]


def _generate_orders(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "order_id": order_id,
            "invoice_no": str(rng.randrange(500)),
            "customer_id": rng.mostly(CUSTOMERS + ["1"] * 20, EDGE_CASE_CUSTOMERS),
            "invoice_date": rng.choice(
                [rng.near_snapshot(), rng.moment(date(2022, 7, 1), 540)]
            ),
            "country": rng.choice(COUNTRIES),
            "created_at": rng.choice(
                [
                    None,
                    datetime(2023, 1, 1),
                    datetime(2023, 10, 1),
                    datetime(2024, 1, 1),
                ]
            ),
        }
        for order_id in rng.sample(range(-20, 900), 320)
    ]


def _generate_items(rng: _RandomDataGenerator, orders: list[dict]) -> list[dict]:
    items = []
    for order in orders:
        order_items = [
            {
                "order_id": rng.mostly(
                    [order["order_id"]], [None, 900, 901, 5_000], 0.03
                ),
                "stock_code": rng.mostly(CODES + CODES[:4] * 5, EDGE_CASE_CODES, 0.1),
                "quantity": rng.mostly(
                    [1, 1, 2, 3, 12], [0, -4, -4, INT_MAX, -INT_MAX - 1], 0.01
                ),
                "unit_price": Decimal(
                    rng.mostly(["1.00", "1.01", "2.55"], EDGE_CASE_STORED_PRICES, 0.03)
                ),
            }
            for _ in range(rng.choice([0, 1, 2, 6, 14]))
        ]
        items += order_items * rng.choice([1, 1, 1, 2, 4])
    item_ids = sorted(rng.sample(range(-(2**22), 2**23), len(items)))
    return [
        {"item_id": item_id, **item}
        for item_id, item in zip(item_ids, items, strict=True)
    ]


def _lines(rng: _RandomDataGenerator, sales: list[dict]) -> list[dict]:
    timestamps = [rng.moment(date(2025, 6, 20), 20) for _ in range(6)]
    timestamps += [datetime(2025, 7, 1), datetime(2024, 9, 29, 2, 30)]
    lines = []
    for _ in range(1_500):
        code = rng.mostly(
            CODES, EDGE_CASE_CODES + [f"n{number}" for number in range(40)], 0.3
        )
        line = {
            "invoice_no": rng.mostly(
                [str(rng.randrange(450, 800))],
                [None, "", "C1", "c1", " C1", "7" * 21, "Ａ"],
            ),
            "stock_code": code,
            "description": rng.mostly(
                [f" ITEM {code}\t", None], [*NAMES, "", "　"], 0.05
            ),
            "quantity": rng.mostly([1, 2], [None, 0, -1, INT_MAX]),
            "invoice_date": rng.mostly(timestamps, [None], 0.3),
            "unit_price": rng.mostly([1.0, 1.01, 1.005], EDGE_CASE_PRICES),
            "customer_id": rng.mostly(
                CUSTOMERS,
                EDGE_CASE_CUSTOMERS + [f"n{number}" for number in range(60)],
                0.3,
            ),
            "country": rng.mostly(COUNTRIES, ["v" * 100, "v" * 101, "v" * 101]),
        }
        if rng.random() < 0.3:
            item = rng.choice(sales[:150])
            line |= {
                name: item[name] for name in ("invoice_no", "stock_code", "quantity")
            }
            line["unit_price"] = float(item["unit_price"])
        elif lines and rng.random() < 0.3:
            line = rng.choice(lines) | {
                name: line[name] for name in rng.sample(sorted(line), 2)
            }
        lines.append(line)
    positions = sorted(rng.sample(range(-(2**21), 2**23), len(lines)))
    return [
        {
            **line,
            "src_pos": position,
            "delivery_no": (1, 2, 3, 5, 8, 9)[index * 6 // len(lines)],
        }
        for index, (position, line) in enumerate(zip(positions, lines, strict=True))
    ]


def _generate_cancellations(rng: _RandomDataGenerator, sales: list[dict]) -> list[dict]:
    lines = []
    for position in range(400):
        item = rng.choice(sales)
        line = {
            "invoice_no": f"C{rng.randrange(150)}",
            "stock_code": rng.mostly([item["stock_code"]], [None, "001\t"]),
            "quantity": rng.mostly([-1, -2, -30], [None, 0, 3, -INT_MAX - 1]),
            "invoice_date": rng.mostly(
                [item["invoice_date"] + timedelta(rng.choice([-1, 0, 0, 9]))],
                [None],
                0.05,
            ),
            "unit_price": rng.choice([None, NAN, 1.0]),
        }
        if lines and rng.random() < 0.2:
            line = rng.choice(lines) | {"unit_price": line["unit_price"]}
        lines.append(
            line
            | {
                "src_pos": position,
                "customer_id": rng.mostly([item["customer_id"]], EDGE_CASE_CUSTOMERS),
            }
        )
    return lines


def _generate_model_runs(rng: _RandomDataGenerator) -> list[dict]:
    def generate_metrics() -> str | None:
        loss = rng.mostly(
            ["0.25", "0.5", "1", "2e-1"], ['"0.1"', "null", "true", "[0.1]"], 0.3
        )
        fold_losses = rng.choice(
            ["[]", "[0.5, 1]", '[0.25, "9", null, [3]]', '"none"', "3", '{"a": 1}']
        )
        metrics_json = f'{{"val_loss": {loss}, "fold_losses": {fold_losses}}}'
        return rng.mostly([metrics_json], [None, "", "[]", "{", '[{"val_loss": 0}]'])

    def generate_parameters() -> str | None:
        depth, weeks = (
            rng.choice(["4", "-1", "4.5", '"4"', "null", "true", "99999999999"])
            for _ in range(2)
        )
        parameters_json = f'{{"max_depth": {depth}, "history": {{"weeks": {weeks}}}}}'
        return rng.mostly([parameters_json], [None, "no", '{"history": 3}'])

    return [
        {
            "run_id": run_id,
            "model_name": rng.mostly(
                ["alpha", "Alpha", f"model-{rng.randrange(15)}"], [None]
            ),
            "run_date": rng.choice([None, datetime(2023, 1, 1), datetime(2023, 2, 1)]),
            "metrics": generate_metrics(),
            "parameters": generate_parameters(),
            "status": rng.mostly(
                ["finished", "FINISHED"], [None, "finished ", "failed"], 0.25
            ),
        }
        for run_id in RUN_IDS[:-1] + [f"other-{number}" for number in range(120)]
    ]


def _generate_churn_predictions(rng: _RandomDataGenerator) -> list[dict]:
    snapshot_dates = [date(2023, month, 1) for month in (1, 2, 9, 9, 12)]
    return [
        {
            "run_id": rng.mostly(RUN_IDS, [None], 0.05),
            "customer_id": rng.mostly(CUSTOMERS, EDGE_CASE_CUSTOMERS),
            "snapshot_date": rng.mostly(
                snapshot_dates, [None, date(2023, 3, 17), date(2023, 10, 1)]
            ),
            "score": rng.mostly([0.5, 0.25, 0.12345, rng.random()], EDGE_CASE_SCORES),
            "scored_at": rng.choice([None, datetime(2023, 1, 1), datetime(2023, 1, 2)]),
        }
        for _ in range(1_500)
    ]


def _generate_demand_predictions(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "prediction_id": prediction_id,
            "run_id": rng.mostly(RUN_IDS, [None], 0.05),
            "stock_code": rng.mostly(CODES, EDGE_CASE_CODES),
            "week_start": rng.mostly(
                [date(2023, 10, 2) + timedelta(weeks=rng.randrange(15))],
                EDGE_CASE_WEEKS,
            ),
            "predicted_units": rng.mostly([0, 2, 5], [None, -1, INT_MAX]),
            "predicted_lower": rng.mostly([0, 2], [None, -1, 9]),
            "predicted_upper": rng.mostly([5, INT_MAX], [None, 0]),
        }
        for prediction_id in range(900)
    ]


def _generate_quarantined_items(
    rng: _RandomDataGenerator, sales: list[dict]
) -> list[dict]:
    overrides = [
        {"invoice_no": None},
        {"invoice_no": "never"},
        {"stock_code": "unlisted"},
        {"stock_code": None},
    ]
    overrides += [
        {"quantity": 77},
        {"quantity": 77},
        {"quantity": INT_MAX},
        {"unit_price": None},
    ]
    templates = [
        sale | rng.mostly([{}], overrides, 0.6) for sale in rng.sample(sales, 80)
    ]
    return [
        rng.choice(templates)
        | {"reject_id": index * 100_000, "load_no": rng.randrange(4)}
        for index in range(500)
    ]
