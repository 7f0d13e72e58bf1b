"""A subset of the public FIX 4.4 data dictionary, and column expressions that
check messages against it and cut repeating groups into instances.

All checks run inside the message's row over its field array
(``array<struct<pos, section, tag, value>>``); nothing is shuffled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Required fields of the standard header and trailer.
REQUIRED_HEADER = ["8", "9", "35", "49", "56", "34", "52"]
REQUIRED_TRAILER = ["10"]

# Required body fields per MsgType: session messages, then NewOrderSingle,
# ExecutionReport, cancel and replace requests, cancel reject, business reject,
# QuoteRequest, Quote and TradeCaptureReport.  Other types are not checked.
REQUIRED_BODY = {
    "0": [], "1": ["112"], "2": ["7", "16"], "3": ["45"], "4": ["36"], "5": [], "A": ["98", "108"],
    "D": ["11", "55", "54", "60", "38", "40"],
    "8": ["37", "17", "150", "39", "55", "54", "151", "14", "6"],
    "F": ["41", "11", "55", "54", "60"],
    "G": ["41", "11", "55", "54", "60", "40"],
    "9": ["37", "11", "41", "39", "434"],
    "j": ["372", "380"],
    "R": ["131", "146"],
    "S": ["117", "55"],
    "AE": ["571", "570", "55", "32", "31", "75", "60", "552"],
}

# Field types of the tags checked for their form.
INT_TAGS = ["9", "34", "146", "453", "552", "555", "78", "802"]
DECIMAL_TAGS = ["6", "14", "31", "32", "38", "44", "151", "687", "80"]
TIMESTAMP_TAGS = ["52", "60"]
DATE_TAGS = ["75", "64", "611"]
CHAR_TAGS = ["54", "39", "40", "150", "624"]
BOOLEAN_TAGS = ["97"]
CURRENCY_TAGS = ["15"]

# Members of the groups below, each with the fields of the groups nested in it.
PARTY_FIELDS = ["448", "447", "452", "802", "523", "803"]
NESTED_PARTY_FIELDS = ["539", "524", "525", "538", "804", "545", "805"]
FEE_FIELDS = ["136", "137", "138", "139", "891"]
ALLOCATION_FIELDS = ["79", "661", "736", "467", "80", "366", "153", "154", "161", "360", "361", *NESTED_PARTY_FIELDS]
LEG_FIELDS = [
    "600", "601", "602", "603", "604", "605", "606", "607", "608", "609", "610", "611", "612", "613", "614", "615", "616",
    "617", "618", "619", "620", "621", "622", "623", "624", "556", "740", "739", "955", "956", "248", "249", "250", "251",
    "252", "253", "257", "596", "597", "598", "599", "687", "690", "683", "688", "689", "564", "565", "587", "588", "637",
    "654", "566", "675", "670", "671", "672", "673", "674", "676", "677", "678", "679", "680", "681", "682", "684", "685",
    "686", *NESTED_PARTY_FIELDS,
]
SIDE_FIELDS = [
    "54", "37", "198", "11", "526", "66", "453", *PARTY_FIELDS, "1", "660", "581", "81", "575", "576", "577", "578", "579",
    "821", "15", "376", "377", "528", "529", "582", "40", "18", "483", "336", "625", "943", "12", "13", "479", "497", "157",
    "230", "158", "159", "738", "920", "921", "922", "238", "237", "118", "119", "155", "156", "77", "58", "354", "355",
    "752", "518", "519", "520", "521", "232", "233", "234", *FEE_FIELDS, "825", "826", "591", "70", "78", *ALLOCATION_FIELDS,
]
SYMBOL_FIELDS = ["55", "65", "48", "22", "460", "167", "200", "541", "15", "54", "38", "64", "40", "60", "44", "126"]

# Repeating groups: name, NumInGroup tag, first (delimiter) field, member fields.
GROUPS = [
    ("legs", "555", "600", LEG_FIELDS),
    ("related_symbols", "146", "55", [*SYMBOL_FIELDS, "453", *PARTY_FIELDS, "555", *LEG_FIELDS]),
    ("parties", "453", "448", PARTY_FIELDS),
    ("allocations", "78", "79", ALLOCATION_FIELDS),
    ("sides", "552", "54", SIDE_FIELDS),
]

_TIMESTAMP = r"^[0-9]{8}-([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def _type_ok(tag: Column, value: Column) -> Column:
    return (
        F.when(tag.isin(INT_TAGS), value.rlike(r"^-?[0-9]+\z"))
        .when(tag.isin(DECIMAL_TAGS), value.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"))
        .when(tag.isin(TIMESTAMP_TAGS), value.rlike(_TIMESTAMP) & F.try_to_timestamp(F.substring(value, 1, 17), F.lit("yyyyMMdd-HH:mm:ss")).isNotNull())
        .when(tag.isin(DATE_TAGS), value.rlike(r"^[0-9]{8}\z") & F.try_to_date(value, "yyyyMMdd").isNotNull())
        .when(tag.isin(CHAR_TAGS), F.char_length(value) == 1)
        .when(tag.isin(BOOLEAN_TAGS), value.isin("Y", "N"))
        .when(tag.isin(CURRENCY_TAGS), value.rlike(r"^[A-Z]{3}\z"))
        .otherwise(F.lit(True))
    )


def required_tags(msg_type: Column) -> Column:
    by_type = F.create_map(*[x for t, tags in REQUIRED_BODY.items() for x in (F.lit(t), F.array(*map(F.lit, tags)))])
    body = F.coalesce(by_type[msg_type], F.array().cast("array<string>"))
    return F.concat(F.array(*map(F.lit, REQUIRED_HEADER)), body, F.array(*map(F.lit, REQUIRED_TRAILER)))


def missing_required(tags: Column, msg_type: Column) -> Column:
    """Required tags of the message type that the message lacks."""
    return F.filter(required_tags(msg_type), lambda t: ~F.array_contains(tags, t))


def badly_typed(fields: Column) -> Column:
    """Tags whose value does not have the form of the field's type."""
    return F.transform(F.filter(fields, lambda f: ~_type_ok(f["tag"], f["value"])), lambda f: f["tag"])


def type_checked(msg_type: Column) -> Column:
    """Whether the required body fields of the message type are known here."""
    return F.coalesce(msg_type.isin(list(REQUIRED_BODY)), F.lit(False))


_END = 1 << 30  # a position after every field


def _first_pos(fields: Column, wanted) -> Column:
    return F.coalesce(F.array_min(F.transform(F.filter(fields, wanted), lambda f: f["pos"])), F.lit(_END))


def _counted_groups(fields: Column, count_tag: str, delimiter: str) -> Column:
    """Each occurrence of the count tag with the positions of the first fields that
    it counts: those before the tag's next occurrence, which starts the same
    group of another parent (the parties of the next side, say)."""

    def group(count):
        until = _first_pos(fields, lambda f: (f["tag"] == count_tag) & (f["pos"] > count["pos"]))
        starts = F.filter(fields, lambda f: (f["tag"] == delimiter) & (f["pos"] > count["pos"]) & (f["pos"] < until))
        return F.struct(count["pos"].alias("pos"), count["value"].alias("value"), until.alias("until"), F.transform(starts, lambda f: f["pos"]).alias("starts"))

    return F.transform(F.filter(fields, lambda f: f["tag"] == count_tag), group)


def _instances(fields: Column, name: str, count_tag: str, delimiter: str, members: list) -> Column:
    def of_group(group):
        def instance(start, k):
            following = F.get(group["starts"], k + 1)
            # The last instance has no successor, so only its members tell its end.
            end = F.coalesce(following, F.least(group["until"], _first_pos(fields, lambda f: (f["pos"] > start) & ~f["tag"].isin(members))))
            body = F.filter(fields, lambda f: (f["pos"] >= start) & (f["pos"] < end))
            return F.struct(
                F.lit(name).alias("group"),
                F.lit(count_tag).alias("count_tag"),
                group["pos"].cast("int").alias("count_pos"),
                group["value"].try_cast("int").alias("declared"),
                (k + 1).alias("instance"),
                F.transform(body, lambda f: F.struct(f["tag"].alias("tag"), f["value"].alias("value"))).alias("fields"),
            )

        return F.transform(group["starts"], instance)

    return F.flatten(F.transform(_counted_groups(fields, count_tag, delimiter), of_group))


def group_instances(fields: Column) -> Column:
    """Every repeating-group instance of a message: group name, count tag and its
    position in the message, the declared count, the 1-based instance number and
    the fields.  An instance starts at the group's first field and holds
    everything up to the next such field; the last one ends at the first field
    that is not a member.  Nested groups stay in their parent's fields and are
    listed on their own too, told apart by the position of their count tag.
    Pass a column: the field array is read again inside the lambdas."""
    return F.concat(*[_instances(fields, *group) for group in GROUPS])


def group_count_errors(fields: Column) -> Column:
    """Groups whose declared NumInGroup differs from the instances present."""
    errors = []
    for name, count_tag, delimiter, _ in GROUPS:
        groups = _counted_groups(fields, count_tag, delimiter)
        wrong = F.filter(groups, lambda g: F.coalesce(g["value"].try_cast("int") != F.size(g["starts"]), F.lit(True)))
        message = lambda value, present: F.concat(F.lit(f"{name}: {count_tag}="), value, F.lit(f" but {delimiter} x"), present.cast("string"))
        errors.append(F.transform(wrong, lambda g: message(F.coalesce(g["value"], F.lit("?")), F.size(g["starts"]))))
        if name in ("legs", "parties", "allocations"):
            # These first fields only occur inside their group.
            orphans = F.size(F.filter(fields, lambda f: f["tag"] == delimiter))
            counted = F.exists(fields, lambda f: f["tag"] == count_tag)
            errors.append(F.when(~counted & (orphans > 0), F.array(message(F.lit("?"), orphans))).otherwise(F.array().cast("array<string>")))
    return F.concat(*errors)
