"""Contracts of the record types this library's jobs validate.

These are the shapes of the sign-up, member, restaurant, menu and settings
records, declared once and reused by every job that reads them.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from recordguard.contract import (
    AfterRule,
    Computed,
    Contract,
    Decimal,
    Field,
    ForbidKeys,
    ListOf,
)
from recordguard.functions import checks

OWNER_NAME_MESSAGE = "Owner name must contain a space"
ADULT_MESSAGE = "Person must be 18 years or older"

# A user sign-up: constrained username, e-mail, age, height, balance and numbers.
USER = Contract(
    name="user",
    fields=(
        Field("username", "string", min_length=3, max_length=10, pattern=r"^\w+$"),
        Field("email", "email"),
        Field("age", "bigint", gt=0, le=120),
        Field("height", "double", gt=0.0),
        Field("is_active", "boolean", default=True),
        Field("balance", Decimal(10, 2)),
        Field("favorite_numbers", ListOf("bigint", min_length=1)),
    ),
)
USER_FIELDS = tuple(f.name for f in USER.fields)

EMPLOYEE = Contract(
    name="employee",
    fields=(Field("name", "string"), Field("position", "string"), Field("email", "email")),
)
OWNER = Contract(name="owner", fields=(Field("name", "string"), Field("email", "email")))
ADDRESS = Contract(
    name="address",
    fields=(
        Field("street", "string"),
        Field("city", "string"),
        Field("state", "string"),
        Field("zip_code", "string"),
    ),
)

# A restaurant listing with nested owner, address and staff.
RESTAURANT = Contract(
    name="restaurant",
    fields=(
        Field("name", "string", pattern=r"^[a-zA-Z0-9-' ]+$"),
        Field("owner", OWNER),
        Field("address", ADDRESS),
        Field("employees", ListOf(EMPLOYEE, min_length=2)),
        Field("number_of_seats", "bigint", gt=0),
        Field("delivery", "boolean"),
        Field("website", "http_url"),
    ),
)

# Owner with record-level rules: no secrets in the raw record; a space in the name.
OWNER_RECORD_RULES = Contract(
    name="owner_record_rules",
    fields=(Field("name", "string"), Field("email", "email")),
    before=(ForbidKeys(("password", "card_number")),),
    after=(AfterRule(lambda v: checks.contains_space(v["name"]), OWNER_NAME_MESSAGE),),
)

# A restaurant as partners send it: the owner's own rules hold inside the listing.
PARTNER_LISTING = RESTAURANT.with_options(
    name="partner_listing",
    fields=tuple(Field("owner", OWNER_RECORD_RULES) if f.name == "owner" else f for f in RESTAURANT.fields),
)

# A member's profile; the titles and the description stay with the written columns.
PROFILE = Contract(
    name="profile",
    fields=(
        Field("id", "bigint", alias="member_id"),
        Field("name", "string", alias="full_name", default="John Doe"),
        Field("age", "bigint", default=None, nullable=True, ge=18, title="The age of the user", description="do not lie!"),
        Field("height", "bigint", default=None, nullable=True, ge=50, le=300, title="The height in cm"),
        Field("friends", ListOf("bigint"), default=[0]),
    ),
)


def person_computed(as_of_year: int) -> Contract:
    """A person with a computed age, ``as_of_year - birth_year``; the name comes from ``full_name``.

    The age is null where the difference does not fit a bigint.
    """
    return Contract(
        name="person_computed",
        fields=(Field("name", "string", alias="full_name"), Field("birth_year", "bigint")),
        computed=(Computed("age", lambda v: F.try_subtract(F.lit(as_of_year).cast("long"), v["birth_year"])),),
    )


# Service settings read from key/value pairs.
def settings(prefix: str = "") -> Contract:
    """Settings of one service; ``prefix`` applies to non-aliased field names only."""
    return Contract(
        name="settings",
        fields=(
            Field("service_name", "string", default="default", alias=(prefix + "service_name") if prefix else None),
            Field("auth_key", "string", alias=(prefix + "auth_key") if prefix else None),
            Field("api_key", "string", alias="my_api_key"),
            Field("url", "string", choices=("env1", "env2")),
        ),
    )


# The settings a service's own files may hold, and no others.
OWN_SETTINGS = Contract(
    name="own_settings",
    extra="forbid",
    fields=(Field("service_name", "string", default="default"), Field("auth_key", "string"), Field("api_key", "string", alias="my_api_key")),
)

# Event properties: one integer k in (0, 80].
EVENT_PROPS = Contract(name="event_props", fields=(Field("k", "bigint", gt=0, le=80),))

# Customer account check: positive balance, short market segment.
CUSTOMER = Contract(
    name="customer",
    fields=(
        Field("c_acctbal", "double", gt=0.0),
        Field("c_mktsegment", "string", max_length=9),
    ),
)
