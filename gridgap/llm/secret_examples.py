"""Synthetic training data to bootstrap the secret classifier until you have reviewed findings of your own.

Findings are generated by combining value types with contexts and paths, with a label for each combination. All values
are randomly generated, so none is a real credential.
"""

from random import Random
from string import ascii_letters, ascii_lowercase, digits
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from gridgap.llm.corpus import create_literal_df
from gridgap.llm.secret_scan import DICTIONARY

# Text that precedes a candidate value, by context type.
_CONTEXT_PREFIXES = {
    "credential": [
        'token = "',
        "API_KEY=",
        '"client_secret": "',
        "password: '",
        "db_password: ",
        "secret = ",
        "Authorization: Bearer ",
        "the access key is ",
        "?access_token=",
        "postgres://admin:",
    ],
    "digest": [
        "commit ",
        "sha256:",
        '"checksum": "',
        "request_id=",
        'ETag: "',
        "revision = '",
        '"id": "',
        "md5 ",
    ],
    "other": ['name = "', "path=", '"title": "', "value: '"],
    "prose": ["", "\n", "(", "see "],
}
_PATHS = {
    "code": [
        None,
        "crawl",
        "src/client.py",
        "deploy/.env",
        "config/settings.yaml",
        "notes.txt",
    ],
    "sample": ["tests/test_login.py", "docs/setup.md", "examples/demo.js"],
    "generated": ["package-lock.json", "go.sum", "logo.svg"],
}
_CONTEXT_SUFFIXES = ['"\n', "'", " ", "\n", ", and ", "@db/main"]

# Each case is (value types, context types, path types, trailing text, label). All cases are equally frequent.
_CASES = [
    ("hex uuid", "credential", "code sample", "", True),
    ("hex random", "credential", "code sample", "", True),
    ("random", "prose other", "code", "", True),
    ("branded", "credential other prose", "code sample generated", "", True),
    ("password", "credential", "code", "", True),
    ("password", "credential", "sample", "", False),
    ("password", "digest other", "code sample", "", False),
    ("hex random password", "credential", "sample", " # a dummy, for example", False),
    ("hex random password", "credential", "code", " as in the example", True),
    ("hex uuid", "digest other prose", "code sample generated", "", False),
    ("random", "digest", "code sample generated", "", False),
    ("random", "prose other", "generated", "", False),
    ("placeholder name", "credential", "code sample", "", False),
    ("placeholder name", "digest other prose", "code sample generated", "", False),
    ("word number", "credential digest other", "code sample", "", False),
    ("word number name", "prose", "code", "", False),
]


def generate_synthetic_findings(spark: SparkSession, per_case: int = 200) -> DataFrame:
    """Generate deterministic findings with ``path``, ``before``, ``candidate``, ``after`` and ``is_secret`` columns."""
    rng = Random(0)
    rows = [
        {
            "path": rng.choice(_PATHS[rng.choice(path_types.split())]),
            "before": rng.choice(_CONTEXT_PREFIXES[rng.choice(context_types.split())]),
            "candidate": rng.choice(
                _generate_values(rng.choice(value_types.split()), rng)
            ),
            "after": rng.choice(_CONTEXT_SUFFIXES) + trailing_text,
            "is_secret": is_secret,
        }
        for value_types, context_types, path_types, trailing_text, is_secret in _CASES
        * per_case
    ]
    return create_literal_df(
        spark,
        rows,
        "path string, before string, candidate string, after string, is_secret boolean",
    )


def _generate_values(value_type: str, rng: Random) -> list[str]:
    """Generate one synthetic value for each format of ``value_type``."""

    def random_string(alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            rng.choices(
                alphabet, k=rng.randint(min_length, max(min_length, max_length))
            )
        )

    alnum = ascii_letters + digits
    hex_digits = digits + "abcdef"
    words = rng.sample(DICTIONARY, 4)
    match value_type:
        case "hex":
            return [
                *(random_string(hex_digits, length) for length in (24, 32, 40, 64)),
                random_string(hex_digits, 32, 48).upper(),
            ]
        case "uuid":
            return [str(UUID(int=rng.getrandbits(128)))]
        case "random":
            return [
                random_string(alnum, 20, 50),
                random_string(alnum + "+/", 40),
                random_string(alnum + "+/", 43) + "=",
            ]
        case "branded":
            return [
                "AKIA" + random_string(alnum, 16).upper(),
                *(
                    prefix + random_string(alnum, 24, 36)
                    for prefix in ("AIza", "ghp_", "sk_live_", "xoxb-")
                ),
                ".".join("eyJ" + random_string(alnum, 30, 60) for _ in range(3)),
                "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
                    "PRIVATE KEY", random_string(alnum + "+/", 64, 200)
                ),
            ]
        case "password":
            return [
                random_string(ascii_letters, 3, 7)
                + random_string(digits, 1)
                + random_string(ascii_letters, 1)
                + random_string(alnum + "!#%*", 4)
            ]
        case "placeholder":
            name = "_".join(words[:2]).upper()
            placeholders = [
                f"YOUR_{name}_HERE",
                f"<{name.lower()}>",
                f"${{{name}}}",
                f"[{words[0].upper()}]",
            ]
            return [
                *placeholders,
                random_string(rng.choice("xX0*"), 8, 40),
                "".join(words[:2]),
            ]
        case "name":
            delimited_names = [separator.join(words) for separator in "_/-."]
            numbered_name = f"{words[0]}-{random_string(ascii_lowercase, 4, 12)}-{random_string(digits, 1, 4)}"
            url = f"https://{words[0]}.example/v2/{words[1]}"
            method_call = "{}.{}_{}({})".format(*words)
            return [
                *delimited_names,
                numbered_name,
                "".join(map(str.title, words)),
                url,
                method_call,
            ]
        case "word":
            return [
                convert_case(random_string(ascii_lowercase, 16, 32))
                for convert_case in (str.lower, str.title, str.upper)
            ]
        case _:
            return [
                random_string(digits, 8, 24),
                random_string(digits, 16),
                "-".join(random_string(digits, 4) for _ in range(4)),
            ]
