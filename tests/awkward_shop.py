"""A small retail test dataset with boundary values, ties, skewed keys and duplicates.

All names and addresses are synthetic, and the text is intentionally corrupted.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

MAX_BIGINT = 2**63 - 1
PAYMENT_CSV_HEADER = "payment_id,sale_id,client_id,payment_date,amount,method,status"

EDGE_CASE_INTEGERS = [
    *[
        None,
        "",
        "  ",
        "n/a",
        "7.0",
        "1e3",
        "\t7",
        "7\n",
        "7\xa0",
        "٧",
        "1 2",
        "+",
        "--1",
        "0x7",
    ],
    *[
        " 007 ",
        "+3",
        "-0",
        "-2",
        "0" * 3000 + "4",
        str(MAX_BIGINT),
        str(MAX_BIGINT + 1),
        "9" * 2500,
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        None,
        "",
        "soon",
        "2024-02-30 10:00:00",
        "31/04/2024",
        "2024-1-5",
        "0000-01-01",
        "2024",
    ],
    *[
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-01-05 10",
    ],
    *[
        "2024-01-05\n",
        "\t2024-01-05",
        "2024-01-05  10:00",
        "2024-01-05 10:00Z",
        "13/13/2024",
    ],
    *[
        "2024-01-05 10:00   x",
        "29/02/2023",
        "29/02/2024",
        " 05/01/2024 10:07 ",
        "0001-01-01",
    ],
    *[
        "2024-03-31 02:30:00",
        "2024-10-27 02:30:00.999+02:00",
        "10/10/1582",
        "9999-12-31 23:59:59",
    ],
]
EDGE_CASE_AMOUNTS = [
    *[
        None,
        "",
        " ",
        "free",
        "5 €",
        "1,234.50",
        "1.234,50",
        "1e2",
        "NaN",
        ".",
        "-",
        "5-",
        "\t5",
    ],
    *[
        "1 234,5",
        "5.",
        ",5",
        "+ 3",
        "-0,005",
        "0.004999999999999999999999999999999999999999999",
    ],
    *[
        "3,998",
        "-12,50 €",
        "99999999.994",
        "99999999.995",
        "1\xa0000",
        "0" * 900 + "1.5",
        "2.675",
    ],
]
NAMES = [
    "Zoé",
    " zoé ",
    "ZOE",
    "",
    " ",
    'a,b "c"',
    "tab\t",
    "\xa0x",
    "ミロ",
    "𠀋" * 20,
    "￮",
]
METHODS = ["card", " CARD", "Card ", "chèque", "CHEQUE", "", "  ", "cash\t"]
STATUSES = ["completed", " Completed ", "COMPLETED", "failed", " pending"]
STATUSES += ["refunded", "", "failed\t"]
AMOUNTS = [
    Decimal(text) for text in "0 0.01 19.99 20 20.01 99.99 100 -20 -0.05 33.33".split()
]
DAYS = [date(2024, *day) for day in [(1, 2), (3, 31), (12, 31)]]
DAYS += [
    date(2025, *day) for day in [(1, 1), (3, 30), (5, 31), (6, 1), (6, 27), (7, 3)]
]
TIME_OF_DAY_SECONDS = [
    0,
    2.5 * 3600,
    6 * 3600 - 0.5,
    6 * 3600,
    12 * 3600,
    23 * 3600 - 1,
    86399.999999,
]

CLIENT_IDS = [-2, 0, *range(1, 25), MAX_BIGINT]
PRODUCT_IDS = [-2, 0, *range(1, 90), MAX_BIGINT]
REGION_IDS = [0, 1, 3, 4, 5, 6]


def tables(seed=1):
    """Generate the rows of each input table, keyed by table name."""
    rng = Random(seed)
    sales = _generate_sales(rng)
    payments = _payments(rng, sales)
    choice = rng.choice
    clients = [
        (
            id_,
            choice(NAMES),
            choice(NAMES),
            f" user{id_}@shop.example",
            _random_timestamp(rng),
        )
        for id_ in CLIENT_IDS
    ]
    products = [
        (id_, choice(NAMES), choice([1, 1, 2, 3, 7, 99]), choice(AMOUNTS))
        for id_ in PRODUCT_IDS
    ]
    timestamps = [
        datetime(2025, 6, 30, 2),
        datetime(2025, 6, 30, 1, 59, 59, 999999),
        _random_timestamp(rng),
    ]
    return {
        "ops_regions": [
            (id_, choice(NAMES), choice(NAMES), _random_timestamp(rng))
            for id_ in REGION_IDS
        ],
        "ops_categories": [(id_, choice(NAMES)) for id_ in (1, 2, 3, 4, 7)],
        "ops_products": products,
        "ops_inventory": [
            (id_, choice([-1, 0, 5, 6]), choice([0, 5]), choice(timestamps))
            for id_ in [*PRODUCT_IDS[5:], 500]
        ],
        "ops_clients": clients,
        "ops_sales": sales,
        "ops_payments": payments,
        "raw_sales": _generate_landing_rows(
            rng, [*sales[20:], (777_777, *sales[0][1:])], 900
        ),
        "raw_clients": _generate_landing_rows(rng, clients, 90),
        "raw_products": _generate_landing_rows(rng, products, 400),
        "payment_file_lines": _generate_payment_files(rng, payments),
        "archive_facts": _generate_archive_rows(rng),
        "promotions": [
            (
                id_,
                choice(NAMES),
                choice([*DAYS, date(2026, 1, 1)]),
                choice([*DAYS, None]),
            )
            for id_ in [*range(-1, 60), MAX_BIGINT]
        ],
        "product_promotions": [
            (
                product_id,
                promotion_id,
                choice([None, Decimal(0), Decimal("33.33"), Decimal(150)]),
            )
            for promotion_id in [*range(-1, 50), 404, MAX_BIGINT]
            for product_id in {1, *rng.sample([*PRODUCT_IDS, 404], 12)}
        ],
    }


def _random_timestamp(rng):
    midnight = datetime.combine(rng.choice(DAYS), datetime.min.time())
    return midnight + timedelta(
        seconds=rng.choice([*TIME_OF_DAY_SECONDS, rng.randrange(86400)])
    )


def _generate_sales(rng):
    choice = rng.choice
    ids = [-MAX_BIGINT - 1, -2, 0, *range(1, 400), *range(10**9, 10**12, 9 * 10**10)]
    ids += [MAX_BIGINT - 1, MAX_BIGINT]
    sales = [
        (
            id_,
            choice([1, choice(CLIENT_IDS), choice([*CLIENT_IDS, 404])]),
            choice([1, choice(PRODUCT_IDS[:9]), choice([*PRODUCT_IDS, 404, 405])]),
            _random_timestamp(rng),
            choice([1, 1, 2, 0, -1, 2**31 - 1]),
            choice([*AMOUNTS * 9, Decimal("99999999.99"), Decimal("-99999999.99")]),
            choice([1, 1, 0, 3, 4, 5, 404, -1]),
        )
        for id_ in ids
    ]
    bulk_sale_date = datetime(2024, 6, 1)
    for client_id in (2, 3, 4):
        for product_id in rng.sample(PRODUCT_IDS, 70):
            sales.append(
                (
                    10**6 + len(sales),
                    client_id,
                    product_id,
                    bulk_sale_date,
                    1,
                    AMOUNTS[2],
                    1,
                )
            )
    return sales


def _payments(rng, sales):
    choice = rng.choice
    delays = [-1, 0, 60, 86400, 86400.000001]
    payments = []
    for id_ in [-5, *range(1, 600), MAX_BIGINT]:
        sale_id, client_id, _, sold_at, _, amount, _ = choice(
            [sales[7], choice(sales), choice(sales)]
        )
        discrepancy = Decimal(choice(["0", "0", "0.01", "0.02", "5"])).copy_sign(amount)
        paid_at = sold_at + timedelta(seconds=choice(delays))
        foreign_keys = choice([(sale_id, client_id)] * 9 + [(404_404, 404)])
        payments.append(
            (
                id_,
                *foreign_keys,
                paid_at,
                amount - discrepancy,
                choice(METHODS),
                choice(STATUSES),
            )
        )
    return payments


def _format_as_raw_input(rng, value):
    """Format a value as manually entered text, with random variations and errors."""
    if isinstance(value, str):
        return rng.choice([value, value, value.upper(), rng.choice(NAMES), None])
    use_edge_case = rng.random() < 0.08
    if isinstance(value, int):
        return rng.choice(
            EDGE_CASE_INTEGERS
            if use_edge_case
            else [str(value), str(value), f" {value} "]
        )
    if isinstance(value, Decimal):
        value = rng.choice([value, value, rng.choice(AMOUNTS)])
        return rng.choice(
            EDGE_CASE_AMOUNTS
            if use_edge_case
            else [str(value), str(value).replace(".", ",")]
        )
    value = rng.choice([value, value, _random_timestamp(rng)])
    return rng.choice(
        EDGE_CASE_TIMESTAMPS
        if use_edge_case
        else [str(value), f"{value:%d/%m/%Y %H:%M:%S}"]
    )


def _generate_landing_rows(rng, rows, count):
    """Generate landing rows with row numbers unrelated to load date and one heavily duplicated row."""
    landing_rows = [
        (
            3 * n - 9,
            rng.choice(DAYS),
            *[_format_as_raw_input(rng, v) for v in rng.choice(rows)],
        )
        for n in range(count)
    ]
    landing_rows += rng.sample(landing_rows, count // 10) + [landing_rows[5]] * (
        count // 2
    )
    rng.shuffle(landing_rows)
    return landing_rows


def _generate_payment_files(rng, payments):
    columns = PAYMENT_CSV_HEADER.split(",")
    layouts = [
        columns,
        columns[::-1],
        ["note", *columns, "amount"],
        columns,
        [*columns, ""],
    ]
    edge_case_lines = [
        None,
        "",
        "  ",
        "\t",
        PAYMENT_CSV_HEADER,
        ",,,,,,",
        '"","","","","","",""',
        "1,2,3",
    ]
    edge_case_lines += [
        '1,1,1,2024-01-05,5,ca"rd,ok',
        '1,1,1,2024-01-05,5,"card" ,ok',
        '1,1,1,1,1,1,"open',
    ]
    edge_case_lines += [
        '1,1,1,2024-01-05,5,"a""b","""',
        '9,1,1,2024-01-05,5,"a""b,",""""',
    ]
    edge_case_lines += ["1,1,1,1,1,1,1,1,1,1"]

    def format_field(text):
        if text and (rng.random() < 0.1 or "," in text or '"' in text):
            return '"' + text.replace('"', '""') + '"'
        return text or ""

    def generate_record(layout):
        payment = rng.choice(payments[:150])
        payment = (rng.choice([payment[0], rng.randrange(700, 760)]), *payment[1:])
        values = dict(
            zip(columns, [_format_as_raw_input(rng, value) for value in payment])
        )
        return ",".join(
            format_field(values.pop(column, 'said "hi", ' * 500)) for column in layout
        )

    files = [
        [
            ",".join(map(format_field, layout)),
            *[generate_record(layout) for _ in range(60)],
            *edge_case_lines,
        ]
        for layout in layouts
    ]
    bad_headers = [
        None,
        PAYMENT_CSV_HEADER.replace(",", ";"),
        PAYMENT_CSV_HEADER.replace("amount", "Amount"),
        PAYMENT_CSV_HEADER + '"',
    ]
    files += [[header, generate_record(columns)] for header in bad_headers] + [
        [PAYMENT_CSV_HEADER],
        [PAYMENT_CSV_HEADER, "x"],
    ]
    rng.shuffle(files)
    lines = [
        (7 * file_index - 7, line_no, line)
        for file_index, file in enumerate(files)
        for line_no, line in enumerate(file, 1)
    ]
    return [*lines, (500, 2, generate_record(columns))]


def _generate_archive_rows(rng):
    dates = [
        20230105,
        20230228,
        20230229,
        20231301,
        20230100,
        1230105,
        120230105,
        -20230105,
        0,
    ]
    times = [0, 5, 235959, 240000, 126000, 120060, -1, -10000, 2**31 - 1, -(2**31)]
    column_values = [range(200), range(150), dates, times, [1, 2, 404], [1, 3, 404]]
    column_values += [[1, -1], AMOUNTS, [1, 2]]
    rows = [
        tuple(rng.choice([*values, None]) for values in column_values)
        for _ in range(200)
    ]
    rows = [(*row, rng.choice([1, 3, 4, 404, None])) for row in rows + rows[:40]]
    return rows + rows[:20] + [rows[50]] * 100 + [(None,) * 10, (1, None, *rows[0][2:])]
