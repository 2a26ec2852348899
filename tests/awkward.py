"""Small input tables that cover edge cases. All users, addresses and lines are synthetic.

Tables are skewed, with one hot key covering about half the rows. Timestamps cluster on a few instants
exactly one deadline, horizon, gap or window apart, plus or minus a second. Any column may be null,
rows are duplicated, and events arrive out of order.
"""

import random
from datetime import UTC, datetime, timedelta

_MIDNIGHT = datetime(2024, 3, 4, tzinfo=UTC)
_BOUNDARY_OFFSETS = (
    -86_400,
    -7_200,
    -3_600,
    -1_800,
    -900,
    -600,
    -60,
    0,
    300,
    600,
    900,
    1_800,
    3_600,
)
_MALFORMED_LINES = (
    *("", " \t", "id,type,time", "1;2;3", "1,2", "\N{BYTE ORDER MARK}1", "a\nb"),
    *("1.5,2,3,4,1709510400", "1,2,3,4,1709510400000"),
)

_USERS = (7, 7, 7, 7, 7, 7, 0, -3, 1, 2, 3, 2**62)
_ITEMS = (10, 10, 10, 10, 10, 0, -1, 11, 12, 2**40)
_IPS = ("192.0.2.1",) * 4 + ("192.0.2.2", "2001:db8::1", "2001:DB8::1", "")
_URLS = ("/",) * 6 + (
    "/checkout",
    "/Checkout",
    "/item/7?a=b/c",
    "/item/7",
    "/static/a.js",
    "",
    "/～",
    "/\U0001f600",
)
_BEHAVIORS = ("pv",) * 8 + ("cart", "cart", "fav", "buy", "PV", "pv ", "", "a,b")
_LOGINS = ("fail",) * 9 + ("success", "success", "success", "logout", "Fail", "")
_ORDERS = ("create",) * 6 + ("pay", "pay", "other", "Pay", "")


def generate_edge_case_tables(seed: int = 0, size: int = 700) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_ts() -> datetime:
        return _MIDNIGHT + timedelta(
            seconds=choice(_BOUNDARY_OFFSETS)
            + choice((-2, -1, 0, 0, 1, 2, 3, 5, 19, 20, 21))
        )

    def make_behavior() -> tuple:
        return (
            choice(_USERS),
            choice(_ITEMS),
            choice((1, 1, 2, 10, -5)),
            choice(_BEHAVIORS),
            random_ts(),
        )

    def make_request() -> tuple:
        return (
            choice(_IPS),
            choice(("-", "", "7")),
            random_ts(),
            choice(("GET", "GET", "POST", "get")),
            choice(_URLS),
        )

    def make_login() -> tuple:
        return (
            choice(_USERS),
            choice((*_IPS, f"198.51.100.{rng.randrange(40)}")),
            choice(_LOGINS),
            random_ts(),
        )

    def make_order() -> tuple:
        return choice((0, rng.randrange(-5, 40))), choice(_ORDERS), random_ts()

    def duplicate_and_shuffle(rows: list) -> list:
        rows = rows + rng.choices(rows, k=size // 10)
        return rng.sample(rows, len(rows))

    def with_nulls(row: tuple) -> tuple:
        return tuple(None if rng.random() < 0.03 else value for value in row)

    def add_seq_numbers(rows: list[tuple]) -> list[tuple]:
        return [(3 * position - 50, *row) for position, row in enumerate(rows)]

    def generate_rows(make_row) -> list[tuple]:
        return add_seq_numbers(
            duplicate_and_shuffle([with_nulls(make_row()) for _ in range(size)])
        )

    def to_csv_line(row: tuple) -> str:
        fields = [
            str(int(value.timestamp()) if isinstance(value, datetime) else value)
            for value in row
        ]
        return choice((",", ",", " ,\t")).join(fields) + choice(
            ("", "", "\r", ",extra")
        )

    def to_log_line(row: tuple) -> str:
        ip, user, ts, method, url = row
        return f"{ip} {user} - {ts:%d/%m/%Y:%H:%M:%S} +0800 {method} {url}" + choice(
            ("", " ", "\t", " HTTP/1.1")
        )

    def generate_lines(make_row, encode=to_csv_line) -> list[str]:
        return duplicate_and_shuffle(
            [*_MALFORMED_LINES, *(encode(make_row()) for _ in range(size))]
        )

    behaviors = generate_rows(make_behavior)
    corrections = [
        to_csv_line((*row[1:3], choice((1, 99)), *row[4:])) for row in behaviors[:60]
    ]
    payloads = [None, None, *generate_lines(make_behavior)]
    offsets = rng.sample(range(2**31 - 200, 2**31 + size), len(payloads))
    messages = [
        (offset, choice((0, 0, 0, 0, 0, 1)), random_ts(), payload)
        for offset, payload in zip(offsets, payloads)
    ]
    clean_file = [
        ("clean.log", to_log_line(("192.0.2.9", "-", random_ts(), "GET", "/")))
        for _ in range(20)
    ]
    funnel_events = [
        (
            rng.randrange(5),
            *with_nulls(
                (
                    random_ts().replace(tzinfo=None),
                    choice(_USERS),
                    choice(("signup", "purchase")),
                )
            ),
        )
        for _ in range(size // 3)
    ]
    return {
        "behaviors": behaviors,
        "web_requests": generate_rows(make_request),
        "login_events": generate_rows(make_login),
        "order_events": generate_rows(make_order),
        "behavior_topic": duplicate_and_shuffle(messages),
        "behavior_files": add_seq_numbers(
            [
                (choice(("a.csv", "b.csv")), line)
                for line in generate_lines(make_behavior) + corrections
            ]
        ),
        "access_log_files": add_seq_numbers(
            [
                (choice(("a.log", "")), line)
                for line in generate_lines(make_request, to_log_line)
            ]
            + clean_file
        ),
        "login_feed": add_seq_numbers([(line,) for line in generate_lines(make_login)]),
        "order_feed": add_seq_numbers([(line,) for line in generate_lines(make_order)]),
        "ip_reviews": add_seq_numbers(
            [
                (f"198.51.100.{n % 12}", random_ts(), choice((True, False, None)))
                for n in range(30)
            ]
        ),
        "events": duplicate_and_shuffle(
            [(*event, 1.0, "{}") for event in funnel_events]
        ),
    }
