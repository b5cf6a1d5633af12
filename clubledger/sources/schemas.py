"""Explicit schemas for the input tables. Schema inference is never used."""

USERS_SCHEMA = "user_id bigint, name string, email string, signup_date date, branch_id bigint, gender string, age_group string"
SUBSCRIPTIONS_SCHEMA = "subscription_id bigint, user_id bigint, plan string, start_date date, end_date date, price decimal(10,2)"
WORKOUTS_SCHEMA = "workout_id bigint, user_id bigint, workout_date date, workout_time string, workout_type string"

CHANGE_METADATA_SCHEMA = "change_id bigint, changed_at timestamp_ntz"
CHECKINS_SCHEMA = "message_id bigint, user_id bigint, checked_in_at timestamp_ntz, received_at timestamp_ntz, workout_type string"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string formatted like those in this module."""
    return [column.split()[0] for column in schema.split(", ")]


def _to_string_schema(schema: str) -> str:
    return ", ".join(f"{name} string" for name in column_names(schema))


RAW_TABLES = {
    "raw_users": _to_string_schema(USERS_SCHEMA),
    "raw_subscriptions": _to_string_schema(SUBSCRIPTIONS_SCHEMA),
    "raw_workouts": _to_string_schema(WORKOUTS_SCHEMA),
}

INPUT_TABLES = {
    **RAW_TABLES,
    "gym_users": USERS_SCHEMA,
    "gym_subscriptions": SUBSCRIPTIONS_SCHEMA,
    "gym_workouts": WORKOUTS_SCHEMA,
    "user_changes": f"{CHANGE_METADATA_SCHEMA}, {USERS_SCHEMA}",
    "subscription_changes": f"{CHANGE_METADATA_SCHEMA}, op string, {SUBSCRIPTIONS_SCHEMA}",
    "checkin_feed": CHECKINS_SCHEMA,
    "erasure_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
}

FEEDS = ("user_changes", "subscription_changes", "checkin_feed")
