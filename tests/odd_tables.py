"""Small synthetic input tables covering the edge cases and malformed data that the jobs accept."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from paysieve import schemas
from tests.builders import company, build_csv_rows, payment, score

_COMPANY_IDS = [
    *(f"c{number}" for number in range(40)),
    "C1",
    "c1 ",
    "",
    "é",
    "é",
    "\U0001f600",
    "～",
]
_NAMES = [
    None,
    "",
    "Unknown",
    "CARD",
    "card",
    " CARD",
    'a, "b"',
    "two\nlines",
    "back\\slash",
    "ü" * 1200,
    "\r",
    "#1",
]
_AMOUNTS = [
    None,
    0,
    -1,
    -0.5,
    -250.005,
    0.005,
    1.005,
    500,
    500,
    1_000_000,
    "999999999999.9999",
]
_SCORES = [0, 0.3, 0.30001, 0.5, 0.6, 0.6, 0.60001, 0.9, 1, 1, 1.5, -0.2]
_FLAGS = [None, 0, 0, 0, 0, 0, 0, 1]
_MINUTES_PER_DAY = 24 * 60


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    payments = [_generate_payment(rng, f"p{number}") for number in range(700)]
    payments += [
        payment(f"hot{n}", "c3", "c4", 100, n // 2 * 15 / 7, "promo") for n in range(45)
    ]
    payments += [
        payment(f"chain{n}", f"x{n}", f"x{n + 1}", minute=None) for n in range(4)
    ]
    payments += [
        payment(f"ring{n}", f"y{n}", f"y{(n + 1) % 5}", minute=30 * _MINUTES_PER_DAY)
        for n in range(5)
    ]
    # Payments every 40 minutes across the DST gap on 3 September 2023, when some time zones skipped 00:00-01:00.
    payments += [
        payment(f"night{n}", "c5", "c6", minute=94 * _MINUTES_PER_DAY + 40 * n)
        for n in range(-2, 4)
    ]
    scored_ids = [
        row["dpt_id"] for row in payments if not row["dpt_id"].endswith("7")
    ] + ["no such payment"]
    payment_updates = [
        _generate_payment(rng, f"p{rng.randrange(650, 730)}", update_id=n)
        for n in range(150)
    ]
    company_updates = [
        _generate_company(rng, rng.choice(_COMPANY_IDS), update_id=n) for n in range(40)
    ]
    companies = [
        company("c3", fraud=1),
        *(_generate_company(rng, rng.choice(_COMPANY_IDS)) for _ in range(90)),
    ]
    return {
        "payments": _add_duplicates(rng, payments),
        "companies": rng.sample(
            [{**row, "row_no": 3 * n} for n, row in enumerate(companies)],
            len(companies),
        ),
        "promotions": [
            {
                "dpt_promotion_id": key,
                "promotion_code": rng.choice(_NAMES),
                "promotion_name": rng.choice(_NAMES),
            }
            for key in (None, None, "", "", "promo", "promo", "Promo", "unused")
        ],
        "payment_requests": [{"request_id": 1, "fee_amount": math.nan, "memo": ""}] * 2
        + [{}],
        "screening_scores": [
            _generate_score(rng, dpt_id)
            for dpt_id in rng.sample(scored_ids, len(scored_ids))
        ],
        "payment_updates": _add_duplicates(rng, payment_updates),
        "company_updates": _add_duplicates(rng, company_updates),
        "csv_lines": _build_malformed_csv_rows(),
    }


def _generate_payment(rng: Random, dpt_id: str, **extra_fields) -> dict:
    buyer_id = rng.choice([None, *_COMPANY_IDS])
    return payment(
        dpt_id,
        buyer_id,
        rng.choice([None, buyer_id, buyer_id, *_COMPANY_IDS[:4], *_COMPANY_IDS[-8:]]),
        amount=rng.choice([*_AMOUNTS, *[round(rng.lognormvariate(6, 2), 4)] * 12]),
        minute=rng.choice(
            [
                None,
                0,
                15,
                30 * _MINUTES_PER_DAY,
                *[rng.uniform(-40, 40) * _MINUTES_PER_DAY] * 3,
                rng.random() * 60,
            ]
        ),
        promotion=rng.choice([None, None, "No Promotion", "promo", "Promo", ""]),
        updated=rng.choice([None, -5, 0, 5]),
        payment_method_name=rng.choice(_NAMES),
        payment_provider_name=rng.choice(_NAMES),
        **extra_fields,
    )


def _generate_company(rng: Random, company_id: str, **extra_fields) -> dict:
    age_hours = rng.choice([None, 36, -12, -36, 0, 24, rng.randrange(40_000)])
    return company(
        company_id,
        rng.choice(_FLAGS),
        rng.choice(_FLAGS),
        (
            None
            if age_hours is None
            else datetime(2024, 7, 1) - timedelta(hours=age_hours)
        ),
        company_type_group=rng.choice(_NAMES),
        company_kyc_status_name=rng.choice([None, "", "VERIFIED", "DRAFT"]),
        testing_account_flag=rng.choice(_FLAGS),
        **extra_fields,
    )


def _generate_score(rng: Random, dpt_id: str) -> dict:
    live_score = rng.choice([*_SCORES, round(rng.random(), 5)])
    return score(
        dpt_id,
        live_score,
        rng.choice([None, round(rng.random(), 5)]),
        rng.choice([None, 0.1, 0.5, 0.8]),
    )


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _build_malformed_csv_rows() -> list[dict]:
    """Build CSV rows covering every kind of malformed input that the importers handle."""
    timestamp = "2023-11-16 19:30:20"
    max_amount = "9" * 18
    amounts = [
        "",
        "1.005",
        "-1.005",
        "007",
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        '"1,250.50"',
        "NA",
        max_amount,
        f"{max_amount}.995",
    ]
    timestamps = [
        f"{timestamp}.123456",
        f"{timestamp}.1234567",
        "2023-02-30 00:00:00",
        "2023-11-16",
        "2023-11-16 24:00:00",
        "N/A",
    ]
    texts = [
        '""',
        '"a,""b"""',
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
        "back\\",
        "NULL",
        '"NA"',
        "a\rb",
        "one,too many",
        "ü",
    ]
    payments = [
        *(f"a{n},,b,s,{amount},m,p,{timestamp}," for n, amount in enumerate(amounts)),
        *(f"t{n},,b,s,1,m,p,,{value}" for n, value in enumerate(timestamps)),
        *(f"q{n},,b,s,1,{text},p,," for n, text in enumerate(texts)),
        *(
            "",
            " ",
            ",,,,,,,,",
            "short,line",
            "k,,b,s,bad,m,p,,",
            "k,,b,s,2,m,p,,",
            "k,,b,s,3,m,p,,",
            "K,,b,s,4,m,p,,",
        ),
    ]
    flags = ["", "1", "1.0", "0.5", "-0.5", "0.49", "32767.4", "32767.5", "yes", "NA"]
    companies = [
        f"c{n},K,,,{flag},0,1,,0,plan,2024-07-0{n % 3 + 1} 12:00:00"
        for n, flag in enumerate(flags)
    ]
    requests = [
        "1,2,3,x,",
        f"-4,2.5,{2**63},{timestamp},NA",
        '"5",1e-3,,"a,b",',
        "6,7",
        '7,1,1,",',
        "",
        '8,8,8,"a\nb",',
    ]
    return [
        *build_csv_rows(
            "payments", "z first.csv", [",".join(schemas.PAYMENTS), "a1,,b,s,77,m,p,,"]
        ),
        *build_csv_rows("payments", "a/second%.csv", ["any header", *payments]),
        *build_csv_rows(
            "payments",
            "_no header.csv",
            ["h,,b,s,1,m,p,,", "k,,b,s,5,m,p,,"],
            first_line_no=250_000,
        ),
        *build_csv_rows(
            "companies",
            "c.csv",
            [",".join(schemas.COMPANIES), *companies, "c0,,,,,,,,,,", "c,,,,,,,,,,"],
        ),
        *build_csv_rows(
            "promotions",
            "c.csv",
            ["id,code,name,cashback", "p,c,n,1.5", "p,d,n,", ",,,", "q,c,n,much"],
        ),
        *build_csv_rows("requests", "r1.csv", ["id,fee,huge,memo,blank", *requests]),
        *build_csv_rows(
            "requests", "r2.csv", ['memo,ID,"odd, name.x",id', "m,1,2,3", "m,1,2,3"]
        ),
        *build_csv_rows("requests", "r3.csv", ["only_in_header"]),
        *build_csv_rows("requests", "r4.csv", ["1,2,3,4,5"], first_line_no=2),
        *build_csv_rows("refunds", "f.csv", ["a,b", "1,NA", "1"]),
    ]
