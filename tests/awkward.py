"""A small test database in which nearly every row is an edge case.

Values are drawn from short lists, so ties, duplicates and orphaned foreign keys are common. All
names, email addresses, password hashes and corrupted dump lines are synthetic.
"""

import itertools
import random
from datetime import datetime, timedelta

from tests.builders import make_dump_file_rows, format_dump_line

LARGE_ID = 2**40

NAMES = ["Ana", "ana", "ANA ", " Ana", "zORA mEI", "Éva", "éva", "Жук", "", "Ｚ", "😀"]
TITLES = [
    "Vault",
    "vault",
    "Vault ",
    "Night, Vault",
    "Ночь",
    "Ａ",
    "😀 NIGHT",
    "x" * 256,
    "",
    "The",
]
TEXTS = [
    None,
    "",
    "the VAULT at night; the vault's night",
    'vaults\tat\nnight\r\\N \\t "quoted" \b\f\v',
    "café café 4th_of ½ ٣ half-lit 😀 ",
    "night vault " * 3_000,
]
FEATURES = [
    None,
    [],
    [None],
    ["", "NULL", None, ""],
    ["a", "a", 'b, "c"', "{d}\\", "tab\t", "A"],
]
PASSWORD_HASHES = [None, "", "ab" * 20, "AB" * 20, "cd" * 32]
AMOUNTS = ["0.00", "0.99", "2.99", "2.99", "2.99", "4.99", "-2.99", "999.99"]

# Report boundaries, a leap day, and local times in New York's DST gap and overlap.
TIMESTAMPS = [
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2024, 3, 7, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2024, 10, 25),
    datetime(2024, 11, 3, 1, 30, 0, 120_000),
    datetime(2024, 12, 22),
    datetime(2024, 12, 23),
    datetime(2024, 12, 29),
]
_MICROSECOND = timedelta(microseconds=1)
DURATIONS = [
    timedelta(days=days) + n * _MICROSECOND
    for days in (-2, 0, 3, 4, 7)
    for n in (-1, 0, 0, 1)
]

MALFORMED_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "+1",
        "1.",
        "1e2",
        "1.234",
        "١",
        "-",
        "1\\n",
        r"\N",
        r"\\N",
        "T",
        "true",
    ),
    *("100.00", "1000", "2147483648", "9223372036854775808", "007", "-0", "2.5"),
    *("2023-02-29", "0000-01-01", "0001-01-01", "2024-1-1", "2024-01-01 24:00:00"),
    *("2024-01-01 00:00:60", "2024-01-01T00:00:00", "2024-01-01 00:00:00.1234567"),
    *("1582-10-10 00:00:00.12", r"\\x0", r"\\xzz", r"\x0aFF", r"\\x", r"\\\x00"),
    *("{", "{,}", "{a,}", "{a b}", '{"a}', r'{"\\a"}', '{"a"b}', "{null}", "x\\"),
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(count: int) -> list[int]:
        return [*range(1, count), LARGE_ID + count]

    def drop_random_rows(rows: list[dict]) -> list[dict]:
        return rng.sample(rows, len(rows) - 1 - len(rows) // 25)

    def make_person() -> dict:
        return {
            "first_name": choice(NAMES),
            "last_name": choice(NAMES),
            "last_update": choice(TIMESTAMPS),
        }

    address_ids = make_ids(20)
    store_ids = make_ids(12)
    staff_ids = make_ids(24)
    customer_ids = make_ids(40)
    actor_ids = make_ids(30)
    film_ids = make_ids(30)
    inventory_ids = make_ids(70)
    rental_ids = make_ids(400)

    def make_film(film_id: int) -> dict:
        return {
            "film_id": film_id,
            "title": choice(TITLES),
            "description": choice(TEXTS),
            "release_year": choice([None, 1900, 1901, 2155, 2156]),
            "rental_duration": choice([0, 3, 3, 7]),
            "rental_rate": choice(["0.00", "2.99", "2.99", "99.99"]),
            "length": choice([None, 0, 59, 60, 61, 120]),
            "replacement_cost": choice(["9.99", "999.99"]),
            "rating": choice([None, "G", "pg", "NC-17", "R "]),
            "special_features": choice(FEATURES),
        }

    def make_renter(customer_id: int) -> dict:
        email = f"m{rng.randrange(30)}@example.test"
        return {
            **make_person(),
            "customer_id": customer_id,
            "store_id": choice(store_ids),
            "email": choice([None, "", "  ", email, email, f" {email.upper()} "]),
            "address_id": choice(address_ids[:3] * 8 + address_ids),
            "activebool": choice([True, False]),
            "create_date": choice(["2024-03-10", "1582-10-10", "2020-02-29"]),
            "last_update": choice([None, *TIMESTAMPS]),
            "active": choice([None, 0, 1]),
        }

    def make_staff(staff_id: int) -> dict:
        return {
            **make_person(),
            "staff_id": staff_id,
            "address_id": choice(address_ids),
            "store_id": choice(store_ids),
            "active": choice([True, False]),
            "username": choice([*NAMES, "é" * 16, "é" * 17]),
            "password": choice(PASSWORD_HASHES),
            "picture": choice([None, b"", b"\x00", bytes(range(256)) * 100]),
        }

    def make_rental(rental_id: int) -> dict:
        rental_date = choice(TIMESTAMPS) + choice([-1, 0, 0, 1]) * _MICROSECOND
        return {
            "rental_id": rental_id,
            "rental_date": rental_date,
            "inventory_id": choice(inventory_ids[5:] + inventory_ids[-1:] * 20),
            "customer_id": choice(customer_ids[3:] + customer_ids[-1:] * 15),
            "return_date": (
                None if rng.random() < 0.15 else rental_date + choice(DURATIONS)
            ),
            "staff_id": choice(staff_ids),
            "last_update": choice(TIMESTAMPS[:3]),
        }

    def make_payment(payment_id: int) -> dict:
        rental = choice(all_rentals)
        return {
            "payment_id": payment_id,
            "customer_id": choice([rental["customer_id"]] * 4 + [choice(customer_ids)]),
            "staff_id": choice([rental["staff_id"]] * 4 + [choice(staff_ids)]),
            "rental_id": rental["rental_id"],
            "amount": choice(AMOUNTS),
            "payment_date": rental["rental_date"] + choice(DURATIONS),
        }

    all_rentals = [make_rental(rental_id) for rental_id in rental_ids]
    payments = [make_payment(payment_id) for payment_id in make_ids(450)]
    payments += [
        {**row, "payment_id": row["payment_id"] + 1_000} for row in payments[:40]
    ]
    category_names = {
        1: "Heist",
        2: "Heist",
        3: "heist",
        4: "Éclat",
        5: "Fable",
        LARGE_ID: "Zoo",
    }
    db = {
        "actor": drop_random_rows(
            [{"actor_id": actor_id, **make_person()} for actor_id in actor_ids]
        ),
        "address": drop_random_rows(
            [
                {
                    "address_id": address_id,
                    "address": choice(["1 Row", "😀" * 50, "x" * 51]),
                    "address2": choice([None, "", "Unit 9"]),
                    "postal_code": choice([None, "", "00501", "0" * 11]),
                    "city": choice(NAMES),
                    "country": choice(NAMES[:4]),
                }
                for address_id in address_ids
            ]
        ),
        "film": drop_random_rows([make_film(film_id) for film_id in film_ids]),
        "film_actor": [
            {"actor_id": actor_id, "film_id": film_id}
            for actor_id, film_id in rng.sample(
                list(itertools.product(actor_ids, film_ids)), 55
            )
        ],
        "film_category": [
            {
                "film_id": film_id,
                "category_id": category_id,
                "category_name": choice([category_names[category_id]] * 9 + ["Alias"]),
            }
            for film_id, category_id in itertools.product(film_ids, category_names)
            if rng.random() < 0.35
        ],
        "inventory": drop_random_rows(
            [
                {
                    "inventory_id": n,
                    "film_id": choice(film_ids),
                    "store_id": choice(store_ids),
                }
                for n in inventory_ids
            ]
        ),
        "payment": payments,
        "rental": drop_random_rows(all_rentals),
        "renter": drop_random_rows(
            [make_renter(customer_id) for customer_id in customer_ids]
        ),
        "staff": drop_random_rows([make_staff(staff_id) for staff_id in staff_ids]),
        "store": drop_random_rows(
            [
                {
                    "store_id": store_id,
                    "manager_staff_id": manager_id,
                    "address_id": choice(address_ids),
                }
                for store_id, manager_id in zip(
                    store_ids, rng.sample(staff_ids, len(store_ids)), strict=True
                )
            ]
        ),
    }

    dump_row_factories = {
        "film": lambda: make_film(choice(film_ids)),
        "new_film": lambda: {"title": choice(TITLES), "description": choice(TEXTS)},
        "payment": lambda: choice(
            [choice(payments), make_payment(rng.randrange(400, 500))]
        ),
        "rental": lambda: choice(
            [choice(all_rentals), make_rental(rng.randrange(385, 410))]
        ),
        "renter": lambda: make_renter(rng.randrange(25, 45)),
        "staff": lambda: make_staff(choice(staff_ids)),
    }
    db["dump_lines"] = make_dump_file_rows(
        "Rental", ["1", "\\."]
    ) + make_dump_file_rows("store", ["\\.", ""])
    for table, make_row in dump_row_factories.items():
        for prefix in ("Z", "a", "é"):
            db["dump_lines"] += _generate_dump_file(
                rng, table, f"{prefix}_{table}.dat", make_row
            )
    rng.shuffle(db["dump_lines"])
    return db


def _generate_dump_file(
    rng: random.Random, table: str, file_name: str, make_row
) -> list[dict]:
    """Generate a dump file that may be corrupted, truncated, missing a line or duplicated."""
    lines = []
    for _ in range(60):
        fields = format_dump_line(table, **make_row()).split("\t")
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        lines.append("\t".join(rng.choice([fields] * 15 + [fields[1:], [*fields, ""]])))
    exported_at = rng.choice(
        ["2024-11-03 05:30+00:00", "2024-11-03 06:30:00.000001+00:00"]
    )
    trailer = rng.choice([["\\.", "", ""], ["\\.", "", ""], []])
    rows = make_dump_file_rows(
        table, lines + trailer, file_name, exported_at=exported_at
    )
    return rng.choice([rows, rows, rows * 2, rows[1:], rows[:7] + rows[8:]])
