"""An edge-case dataset dominated by ties, nulls, duplicates and boundary values. All data is synthetic,
and the malformed payloads and log lines are intentional.
"""

import json
from datetime import datetime, timedelta
from random import Random

from rosterflow.operators.sequences import NUMBERS_PER_BLOCK
from rosterflow.schemas import LEAF_PATHS, REQUIRED_FIELDS
from tests.builders import ABSENT, START, at, log_file, make_message, make_profile

DAY = 86_400

EMAILS = [
    *(
        f"user{i}@{domain}"
        for i in range(6)
        for domain in ("example.com", "mail.example.org")
    ),
    *(
        "User1@Example.com",
        " user1@example.com ",
        "\tuser2@example.com",
        "É@example.com",
        "é@example.com",
    ),
    *(
        "",
        "  ",
        "no-at-sign",
        "two@at@example.com",
        "ends-in@",
        "😀@￮.example",
        "x@😀.example",
    ),
]
NATIONALITIES = ["XA", "XA", "XB", "xa", " XA", "", "😀😀"]
BIRTHDATES = [
    *(
        "1990-06-17T08:12:45.310Z",
        "1990-06-17",
        "1992-02-29T00:00:00Z",
        "1991-02-29",
        "2024-01-01",
        "2024-01-02",
    ),
    *(
        "1934-01-01",
        "0001-01-01",
        "0000-01-01",
        "1582-10-10",
        "1990-6-17T0",
        " 1990-06-17",
        "",
        None,
    ),
]
AGES = [33, 33, 31, 0, 90, -1, 2**31 - 1, None]
POSTCODES = ["0123", "AB1 2CD", " ", "", "true", 2**31, 1.5, [1], False]
TEXTS = [
    *(
        "write to user1@example.com or USER1@example.com.",
        "a@b.cc@d.ee x.y@example.com1z@example.org",
        "",
        None,
    ),
    *(
        "é192.0.2.1é _192.0.2.1 1.2.3.4.5 1234.1.1.1",
        "1234567890123456é 12345678901234567 x1234567890123456",
    ),
    *(
        "+1 (555) 555-01001.2.3.4",
        "1234567890123456@example.com192.0.2.7",
        "٣.٣.٣.٣\r\n😀",
    ),
]

# Times near the resend, session, lateness, block and day boundaries, and a daylight saving transition.
_BASE_SECONDS = [
    0,
    590,
    3600,
    DAY - 5,
    3 * DAY,
    17 * DAY,
    20 * DAY,
    24 * DAY,
    100 * DAY + 2 * 3600,
]
_OFFSET_SECONDS = [0, 0, 0.0009, 4.999999, 5, 15, 30.000001, 60, 60.000001]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    rng = Random(seed)
    messages = _random_messages(rng)
    return {
        "profile_messages": messages,
        "fetched_users": _random_fetches(rng),
        "stored_profiles": _random_stored_profiles(rng),
        "batch_offsets": _random_batch_offsets(rng, messages),
        "age_docs": _random_documents(
            rng, "avg_age", [30.25, 41.0, None, float("nan"), float("inf")], "age_count"
        ),
        "nationality_docs": _random_documents(
            rng, "nat", [None, *NATIONALITIES[:4]], "user_count"
        ),
        "domain_docs": _random_documents(
            rng,
            "email_domain",
            [None, "", "example.com", "Example.com"],
            "domain_count",
        ),
        "log_lines": _random_log_lines(rng),
        "subject_requests": [
            {
                "request_id": i,
                "email": rng.choice([*EMAILS, None, "unknown@example.com"]),
                "kind": rng.choice(["erase", "erase", "access", "Erase", None]),
                "requested_at": at(_random_seconds(rng)),
            }
            for i in range(30)
        ],
        "processing_register": [
            {
                "entry_id": i,
                "dataset": rng.choice(
                    ["profile_messages", "profile_messages", "stored_profiles", None]
                ),
                "field_path": rng.choice(
                    [*LEAF_PATHS, "name", "written_at", "age", None]
                ),
                "data_class": rng.choice(["name", "address", None]),
                "purpose": rng.choice(["statistics", "", None]),
                "safeguard": rng.choice(["masked", None]),
            }
            for i in range(40)
        ],
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(TEXTS)],
        "pages": [
            {"page_id": i, "html": f"<p>{text}</p>"} for i, text in enumerate(TEXTS[:3])
        ],
        "conversations": [
            {"conv_id": 1, "turn": rng.choice([0, 1, None]), "text": text}
            for text in TEXTS * 2
        ],
    }


def _random_seconds(rng: Random) -> float:
    return rng.choice(_BASE_SECONDS) + rng.choice(_OFFSET_SECONDS)


def _random_profile(rng: Random, **changes) -> dict:
    user_index = rng.choice([0, rng.randrange(len(EMAILS)), rng.randrange(len(EMAILS))])
    field_options = {
        "nat": NATIONALITIES,
        "gender": ["male", ""],
        "dob__date": BIRTHDATES,
        "dob__age": AGES,
        "name__last": ['O"Velko\\\n', "  ", "Велко😀", None],
        "location__postcode": [0, None],
        "location__city": ["", None],
        "location__country": ["Southland", None],
        "location__coordinates__latitude": ["90", "90.01", "-5.", "1e1", "3\n", None],
        "location__street": [None, {"number": None, "name": "Mill Lane"}],
        "login__password": ["another-made-up-one", " ", None],
        "login__uuid": [f"account-{user_index + 1}", "", " ", None],
        "id__value": [f"number-{user_index // 3}", " "],
    }
    random_overrides = {
        path: rng.choice(options)
        for path, options in field_options.items()
        if rng.random() < 0.12
    }
    return make_profile(
        **{
            "email": EMAILS[user_index],
            "login__uuid": f"account-{user_index}",
            **random_overrides,
            **changes,
        }
    )


def _random_body(rng: Random):
    profile = _random_profile(rng)
    payload = json.dumps(
        profile, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    if rng.random() < 0.6:
        return payload
    return rng.choice(
        [
            *(
                None,
                b"",
                "  ",
                "null",
                "5",
                "{}",
                payload[:-1],
                payload + "}",
                payload + payload,
                b"\xff" + payload.encode(),
            ),
            *(
                [profile, 5],
                [payload],
                [],
                {"results": [profile, {}]},
                {"results": profile},
                json.dumps(payload),
            ),
            _random_profile(
                rng, **{rng.choice(REQUIRED_FIELDS): rng.choice([None, ABSENT])}
            ),
            _random_profile(rng, nat=ABSENT, Nat="XA"),
            _random_profile(rng, name=rng.choice([{}, "Ana", [1]])),
            _random_profile(
                rng, dob__age=rng.choice(["33", 33.5, 2**31, True, {"years": 3}])
            ),
            _random_profile(rng, location__postcode=rng.choice(POSTCODES)),
            _random_profile(
                rng,
                location__coordinates__longitude=12.5,
                tags={"nat": 5},
                **{"name.first": None},
            ),
        ]
    )


def _random_messages(rng: Random) -> list[dict]:
    messages = []
    for partition, offset in (
        (0, -20),
        (1, NUMBERS_PER_BLOCK - 40),
        (5, 2**31 - 10),
        (9, 2**60),
    ):
        for _ in range(110):
            offset += rng.choice([1] * 12 + [2, 5, 3 * NUMBERS_PER_BLOCK])
            messages.append(
                make_message(offset, _random_body(rng), _random_seconds(rng), partition)
            )
            if rng.random() < 0.15:
                original = rng.choice(messages)
                resend_delay = timedelta(seconds=rng.choice(_OFFSET_SECONDS))
                messages[-1] |= {
                    "msg_value": original["msg_value"],
                    "msg_ts": original["msg_ts"] + resend_delay,
                }
    messages += rng.choices(messages, k=60)
    rng.shuffle(messages)
    return messages


def _random_fetches(rng: Random) -> list[dict]:
    profiles = [
        None,
        {},
        _random_profile(rng, login=None),
        _random_profile(rng, registered=None),
        _random_profile(rng, name={}),
    ]
    profiles += [_random_profile(rng) for _ in range(60)]
    return [
        {"fetch_id": i - 3, "fetched_at": at(_random_seconds(rng)), "profile": profile}
        for i, profile in enumerate(profiles)
    ]


def _random_stored_profiles(rng: Random) -> list[dict]:
    cutoff = datetime(2023, 1, 1)
    names = [
        "Ms Ana Velko",
        "MS ANA VELKO",
        "Ms Ana Velk😀",
        "Mr Ana Velk",
        "Ms Ána Velkoo",
        "Ms ána Velko",
    ]
    names += ["", "ab", None]
    return [
        {
            "email": email,
            "written_at": rng.choice(
                [at(_random_seconds(rng)), cutoff, cutoff - timedelta(microseconds=1)]
            ),
            "gender": rng.choice(["female"] * 4 + [None]),
            "full_name": rng.choice(names),
            "birthdate": rng.choice(BIRTHDATES[:2] * 5 + BIRTHDATES),
            "age": rng.choice([33] * 6 + AGES),
            "city": rng.choice(["Orin", "Orin", "orin", None]),
            "state": rng.choice(["Westmark", None]),
            "country": rng.choice(["Norland"] * 3 + [None]),
            "postcode": rng.choice([1234, None]),
            "nat": rng.choice([*NATIONALITIES, None]),
        }
        for email in EMAILS[::3]
        + EMAILS[1::3]
        + [f"stored{i}@example.com" for i in range(70)]
    ]


def _random_batch_offsets(rng: Random, messages: list[dict]) -> list[dict]:
    """Generate batches with non-monotonic end offsets, on partitions that only partly overlap the topic's."""
    rows = []
    for partition in (0, 1, 5, 77):
        offsets = sorted(
            row["msg_offset"] for row in messages if row["msg_partition"] == partition
        ) or range(200)
        for batch_id in rng.sample(range(10), 8):
            is_committed = partition != 5 and batch_id < 7
            rows.append(
                {
                    "batch_id": batch_id + 10 * (partition == 5),
                    "msg_partition": partition,
                    "end_offset": offsets[max(batch_id * 10 + rng.randint(-15, 10), 0)],
                    "planned_at": START,
                    "committed_at": at(_random_seconds(rng)) if is_committed else None,
                }
            )
    return rows


def _random_documents(
    rng: Random, value_col: str, values: list, count_col: str
) -> list[dict]:
    return [
        {
            "doc_id": i,
            "batch_id": rng.randrange(20),
            "written_at": START,
            value_col: rng.choice(values),
            count_col: rng.choice([0, 0, 2, 2, 2, 7, -1]),
        }
        for i in range(30)
    ]


def _random_log_lines(rng: Random) -> list[dict]:
    timestamps = ["2023-12-01 10:00:00,123", "2024-03-10 02:30:00,000"]
    timestamps += ["2023-02-30 10:00:00,000", "0000-01-01 00:00:00,000"]
    levels = [
        " - ERROR - ",
        " [ERROR] ",
        " - INFO - ",
        " [ERRORS] ",
        " - error - ",
        " [ERROR]",
    ]
    texts = [
        *(text for text in TEXTS if text is not None),
        *(
            "got record: {got record: user1@example.com",
            "timeout after 12 ms\nin line 7",
            "timeout after 345 ms",
        ),
    ]
    rows = log_file(
        "store.log",
        "batch 1 failed: its beginning is lost",
        *(
            f"{timestamps[0]} [ERROR] batch {batch_id} failed: no answer"
            for batch_id in ("2", "3", "04", "5", "8")
        ),
        "batch 2 written",
        f"{timestamps[2]} [INFO] batch 3 written",
    )
    rows += log_file(
        "other.log", f"{timestamps[0]} - INFO - batch 5 written", component="producer"
    )
    for name in ("a.log", "b.log"):
        lines = [
            rng.choice(["", rng.choice(timestamps) + rng.choice(levels)])
            + rng.choice(texts)
            for _ in range(80)
        ]
        rows += [
            row | {"line_no": row["line_no"] * NUMBERS_PER_BLOCK // 3}
            for row in log_file(name, *lines)
        ]
    return rows + rng.choices(rows, k=20)
