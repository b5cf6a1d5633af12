"""Small randomized tables with a high rate of edge cases.

All names, addresses and corrupted values here are synthetic test data. Values cluster around the jobs' boundary
conditions, and the data is skewed so that user 1 has about a third of all records.
"""

from datetime import date, datetime, timedelta
from random import Random

KNOWN_USERS = range(1, 41)

_PLAN_VALUES = ["Basic", "Standard", "Pro"] * 3 + [None, "basic"]
_PRICES = [
    "29.90",
    "29.90",
    "45.01",
    "0.00",
    "-45.01",
    "0.05",
    "-0.05",
    "729.00",
    "99999999.99",
    None,
]
_CLASSES = [
    "Yoga",
    "Yoga",
    "yoga",
    " YOGA ",
    "Spin",
    "Swim",
    "Box",
    "Élan",
    "élan",
    "ヨガ",
    "😀",
    "Ａ",
    "",
    " ",
    None,
]
_TIMES = [
    "07:00:00",
    "07:00:00",
    "18:30:15",
    "23:59:59",
    "00:00:00",
    "24:00:00",
    "7:00:00",
    "07:00:00\n",
    "",
    "noon",
]
_NAMES = [
    "Ann Lee",
    " ann lee",
    "ANN LEE ",
    "Éva Roy",
    "éva roy",
    'Bo "B" Ek',
    "Ek, Bo",
    "Bo\r\nEk",
    "Bo\\",
    "",
    None,
]

_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "U-7",
    "7.0",
    "1e1",
    "\t7",
    "7\n",
    "٧",
    "+",
    "9223372036854775808",
    "9223372036854775807",
]
_EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "2023-02-29",
    "0000-01-01",
    "2024-1-5",
    "2024-01-05\n",
    "2024-01-05 10:00",
    "05/01/2024",
]
_EDGE_CASE_PRICES = [
    "",
    ".",
    "1,5",
    "$5",
    "1e2",
    "1.2.3",
    "NaN",
    "99999999.995",
    "-99999999.994",
    "5.",
    ".5",
    "+0.005",
]
_EDGE_CASE_PRICES += [
    "-0.005",
    " 12.345 ",
    "0" * 50 + "1.5",
    "0.00" + "4" + "9" * 60,
    "9" * 60,
]
_EDGE_CASE_TIMES = [
    None,
    "7:05",
    " 09:30 ",
    "23:60",
    "1:2",
    "007:00",
    "07:00:60",
    "07:00:00.5",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the base tables, feeds and raw exports, keyed by table name."""
    rng = Random(seed)
    bills = _with_duplicates(rng, [_random_bill(rng) for _ in range(220)])
    workouts = _with_duplicates(rng, [_random_workout(rng) for _ in range(600)])
    return {
        "gym_users": [_random_user(rng, user_id) for user_id in KNOWN_USERS],
        "gym_subscriptions": [(i * 400_000, *bill) for i, bill in enumerate(bills)],
        "gym_workouts": [(i, *workout) for i, workout in enumerate(workouts)],
        "user_changes": _with_duplicates(
            rng, [_random_user_change(rng, i) for i in range(150)]
        ),
        "subscription_changes": _with_duplicates(
            rng, [_random_bill_change(rng, i) for i in range(240)]
        ),
        "checkin_feed": _with_duplicates(
            rng, [_random_checkin(rng, i, workouts) for i in range(500)]
        ),
        "raw_users": _with_duplicates(
            rng, [_raw_user(rng, user_id) for user_id in [*range(1, 120), 2, 3, 3, 4]]
        ),
        "raw_subscriptions": _with_duplicates(
            rng, [_raw_bill(rng) for _ in range(400)]
        ),
        "raw_workouts": _with_duplicates(rng, [_raw_workout(rng) for _ in range(400)]),
    }


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 25
    return rng.sample(rows, len(rows))


def _maybe_edge_case(rng: Random, edge_cases: list, default, probability: float = 0.12):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_user_id(rng: Random) -> int | None:
    return _maybe_edge_case(
        rng,
        [None, 900, 901],
        1 if rng.random() < 0.35 else rng.choice(KNOWN_USERS[:-3]),
    )


def _random_date(rng: Random) -> date:
    year, month = divmod(2024 * 12 + rng.randrange(16), 12)
    return date(year, month + 1, 1) + timedelta(
        days=rng.choice([-1, 0, 0, 1, 14, rng.randrange(28)])
    )


def _random_timestamp(rng: Random) -> datetime:
    # Daylight saving time skips 02:00 to 03:00 on this date in the session time zone.
    dst_gap_start = datetime(2025, 3, 9, 2)
    days = rng.choice([-9, -7, 0, 0, 0, 1, 7, 23])
    hours = rng.choice([-4, -2, 0, 0.5, 1, 2, 4, 22])
    return dst_gap_start + timedelta(
        days=days, hours=hours, microseconds=rng.choice([-1, 0, 0, 0, 1])
    )


def _random_user(rng: Random, user_id: int) -> tuple:
    email = _maybe_edge_case(
        rng,
        [None, "", " ", "A1@example.com "],
        f"a{rng.randrange(70)}@example.com",
        0.3,
    )
    gender = rng.choice(["Female", "Male", "male", ""])
    age_group = rng.choice(["18-24", "55+"])
    return (
        user_id,
        _maybe_edge_case(rng, _NAMES, f"N{user_id}", 0.5),
        email,
        _random_date(rng),
        rng.randint(1, 3),
        gender,
        age_group,
    )


def _random_bill(rng: Random) -> tuple:
    start = _random_date(rng)
    durations = [0, 1, 27, 29, 30, 30, 364, -1, -45]
    end = _maybe_edge_case(
        rng,
        [None, _random_date(rng), date(2025, 2, 28)],
        start + timedelta(days=rng.choice(durations)),
        0.25,
    )
    return (
        _random_user_id(rng),
        rng.choice(_PLAN_VALUES),
        start,
        end,
        rng.choice(_PRICES),
    )


def _random_workout(rng: Random) -> tuple:
    day = _maybe_edge_case(
        rng,
        [date(1969, 12, 31), date(2000, 1, 1), date(2027, 6, 1)],
        _random_date(rng),
        0.03,
    )
    return _random_user_id(rng), day, rng.choice(_TIMES), rng.choice(_CLASSES)


def _random_user_change(rng: Random, change_id: int) -> tuple:
    user_id, name, email, signup, branch, gender, age_group = _random_user(
        rng, _random_user_id(rng) or 902
    )
    name = _maybe_edge_case(rng, ["😀" * 100, "x" * 101], name)
    gender = _maybe_edge_case(rng, [None, "x" * 11], gender)
    record = (
        name,
        email,
        _maybe_edge_case(rng, [None], signup),
        _maybe_edge_case(rng, [None], branch),
        gender,
        age_group,
    )
    return change_id, _random_timestamp(rng), user_id, *record


def _random_bill_change(rng: Random, change_id: int) -> tuple:
    op = rng.choice(
        ["insert", "insert", "insert", "update", "update", "delete", "DELETE"]
    )
    bill = tuple(
        _maybe_edge_case(rng, [None], value, 0.6 if op == "delete" else 0.04)
        for value in _random_bill(rng)
    )
    return (
        change_id,
        _random_timestamp(rng),
        op,
        rng.randrange(200, 310) * 400_000,
        *bill,
    )


def _random_checkin(rng: Random, message_id: int, workouts: list[tuple]) -> tuple:
    user_id = _random_user_id(rng)
    event_time = _random_timestamp(rng)
    workout_type = _maybe_edge_case(rng, ["😀" * 50, "x" * 51], rng.choice(_CLASSES))
    if rng.random() < 0.15:
        user_id, day, _, workout_type = rng.choice(
            [workout for workout in workouts if workout[2] == "07:00:00"]
        )
        event_time = datetime(day.year, day.month, day.day, 7, 0, 0, 999_999)
    delay = timedelta(
        hours=rng.choice([-1, 0, 0, 24, 24, 2000]), microseconds=rng.choice([0, 1])
    )
    return (
        message_id,
        user_id,
        _maybe_edge_case(rng, [None], event_time, 0.05),
        event_time + delay,
        workout_type,
    )


def _raw_id(rng: Random, value: int | None) -> str | None:
    text = (
        None
        if value is None
        else rng.choice(["{}", "{}", " {} ", "+{}", "00{}"]).format(value)
    )
    return _maybe_edge_case(rng, _EDGE_CASE_IDS, text)


def _raw_date(rng: Random, day: date | None) -> str | None:
    return _maybe_edge_case(
        rng,
        _EDGE_CASE_DATES,
        rng.choice(["{}", "{}", " {} "]).format(day) if day else "",
    )


def _raw_user(rng: Random, user_id: int) -> tuple:
    if user_id == 1:
        return "1", "Walk-in", None, "0001-01-01", "-1", "", ""
    _, name, email, signup, branch, gender, age_group = _random_user(rng, user_id)
    name = _maybe_edge_case(rng, ["😀" * 100, "x" * 5000], name)
    gender = _maybe_edge_case(rng, [None, "Female     "], gender)
    return (
        _raw_id(rng, user_id),
        name,
        email,
        _raw_date(rng, signup),
        _raw_id(rng, branch),
        gender,
        age_group,
    )


def _raw_bill(rng: Random) -> tuple:
    user_id, plan, start, end, price = _random_bill(rng)
    plan = _maybe_edge_case(rng, ["", "Pro ", "x" * 300], plan, 0.05)
    price = _maybe_edge_case(rng, _EDGE_CASE_PRICES, price, 0.4)
    return (
        rng.choice(["1", "junk", None]),
        _raw_id(rng, user_id),
        plan,
        _raw_date(rng, start),
        _raw_date(rng, end),
        price,
    )


def _raw_workout(rng: Random) -> tuple:
    user_id, day, time, workout_type = _random_workout(rng)
    time = _maybe_edge_case(rng, _EDGE_CASE_TIMES, time, 0.3)
    workout_type = _maybe_edge_case(rng, ["😀" * 50, "x" * 51], workout_type)
    return (
        rng.choice(["1", "junk", None]),
        _raw_id(rng, user_id),
        _raw_date(rng, day),
        time,
        workout_type,
    )
