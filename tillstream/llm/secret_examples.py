"""Synthetic labelled findings for bootstrapping the classifier when no triaged findings are available yet.

Every value is generated from a hash of its row number. None is, or ever was, a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.secret_features import (
    COMMON_WORDS,
    NON_SECRET_WORDS,
    PASSWORD_WORDS,
    PLACEHOLDER_WORDS,
    SECRET_WORDS,
    TOKEN_PREFIXES,
)

# Each case is (value type, preceding context type, path type, is_secret label).
CASES = (
    ("token", "any", "any", True),
    ("token", "prose", "any", True),
    ("private_key", "any", "any", True),
    ("random", "secret", "any", True),
    ("hex", "secret", "any", True),
    ("hex", "secret", "plain", True),
    ("random", "password", "any", True),
    ("random", "other", "settings", True),
    ("password", "password", "plain", True),
    ("password", "secret", "settings", True),
    ("password", "address", "plain", True),
    ("hex", "harmless", "any", False),
    ("hex", "prose", "any", False),
    ("hex", "other", "any", False),
    ("random", "harmless", "any", False),
    ("random", "prose", "plain", False),
    ("number", "prose", "any", False),
    ("number", "other", "any", False),
    ("identifier", "any", "any", False),
    ("identifier", "secret", "any", False),
    ("placeholder", "any", "any", False),
    ("placeholder", "secret", "any", False),
    ("placeholder", "password", "any", False),
    ("password", "other", "any", False),
    ("password", "password", "example", False),
)


def generate_example_findings(
    spark: SparkSession, rows_per_case: int = 160
) -> DataFrame:
    """Generate deterministic findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    values = _value_expressions()
    contexts = _context_expressions()
    paths = _path_expressions()
    seed_df = spark.range(0, rows_per_case * len(CASES), numPartitions=1).selectExpr(
        "id",
        f"CAST(id % {len(CASES)} AS int) + 1 AS kind",
        "sha2(CAST(id AS string), 256) AS digits",
        "translate(base64(unhex(sha2(CAST(id AS string), 384))), '=', '') AS letters",
    )
    variants_df = seed_df.selectExpr(
        "id",
        "kind",
        *(f"{sql} AS value_{name}" for name, sql in values.items()),
        *(f"{sql} AS before_{name}" for name, sql in contexts.items()),
        *(f"{sql} AS path_{name}" for name, sql in paths.items()),
    )
    case_exprs = (
        f"elt(kind, {', '.join(f'{column}_{case[index]}' for case in CASES)}) AS {column}"
        for index, column in enumerate(("value", "before", "path"))
    )
    label_sql = f"element_at(array({', '.join(str(case[-1]) for case in CASES)}), kind) AS is_secret"
    after_sql = _random_word_sql(
        "after", ['"', '",', '" and then', " was", "", ";", " is the key", '" token']
    )
    findings_df = variants_df.selectExpr("id", *case_exprs, label_sql)
    return findings_df.selectExpr(
        "value",
        "before",
        f"if(before LIKE '%://%', '@db', {after_sql}) after",
        "path",
        "is_secret",
    )


def _value_expressions() -> dict[str, str]:
    alphanumeric = "translate(letters, '+/', '')"
    word1, word2, word3 = (_random_word_sql(f"word{n}", COMMON_WORDS) for n in range(3))
    keyword = _random_word_sql("name", SECRET_WORDS + PASSWORD_WORDS)
    placeholder = _random_word_sql("hint", PLACEHOLDER_WORDS)
    prefix = _random_word_sql("prefix", TOKEN_PREFIXES)
    serial = _number("serial", 1, 9999)
    hex_digits = (
        f"left(digits, {_random_choice_sql('width', '24', '32', '40', '40', '64')})"
    )
    return {
        "token": _random_choice_sql(
            "token",
            f"{prefix} || left({alphanumeric}, {_number('length', 20, 48)})",
            f"{prefix} || left({alphanumeric}, {_number('length', 20, 48)})",
            f"'AKIA' || upper(left({alphanumeric}, 16))",
        ),
        "private_key": "'-----BEGIN PRIVATE KEY----- ' || letters || reverse(letters) || ' -----END PRIVATE KEY-----'",
        "random": f"left({_random_choice_sql('form', 'letters', alphanumeric, f'upper({alphanumeric})')}, {_number('n', 16, 60)})",
        "hex": _random_choice_sql(
            "hex",
            hex_digits,
            hex_digits,
            f"upper({hex_digits})",
            "regexp_replace(left(digits, 32), '(.{8})(.{4})(.{4})(.{4})(.{12})', '$1-$2-$3-$4-$5')",
        ),
        "password": _random_choice_sql(
            "password",
            f"left({alphanumeric}, {_number('length', 8, 16)})",
            f"initcap(left(regexp_replace(letters, '[^a-z]', ''), 7)) || {serial} || {_random_word_sql('sign', ['!', '#', ''])}",
            f"lower(left(regexp_replace(letters, '[^a-zA-Z]', ''), {_number('length', 6, 22)})) || {serial} % 10",
        ),
        "number": f"left(translate(digits, 'abcdef', '135790'), {_number('length', 8, 24)})",
        "identifier": _random_choice_sql(
            "identifier",
            f"{word1} || initcap({word2}) || initcap({word3})",
            f"concat_ws({_random_word_sql('joint', ['_', '-', '/', '.'])}, {word1}, {word2}, {word3}, {serial})",
            f"upper(concat_ws('_', {word1}, {word2}, {keyword}))",
            f"concat_ws('.', {word1}, {keyword})",
        ),
        "placeholder": _random_choice_sql(
            "placeholder",
            f"upper(concat_ws('_', {placeholder}, {word1}, {keyword}))",
            f"concat_ws({_random_word_sql('joint', ['_', '-', ''])}, {placeholder}, {keyword})",
            f"{placeholder} || 'me'",
            f"{_random_choice_sql('stub', prefix, repr(''))} || repeat({_random_word_sql('filler', 'xX0*')}, {_number('length', 8, 40)})",
            f"{prefix} || upper(left({alphanumeric}, 9)) || 'EXAMPLE'",
            f"'$' || '{{' || upper({word1} || '_' || {keyword}) || '}}'",
            f"'<' || {word1} || '-' || {keyword} || '>'",
        ),
    }


def _context_expressions() -> dict[str, str]:
    prose_prefixes = [
        "",
        "and so it was ",
        "see also ",
        "export ",
        "das ist ",
        "  ",
        "of the ",
        "la suite, ",
    ]
    prose = _random_word_sql(
        "prose",
        [*prose_prefixes, "id = 7, ", "in order to ", "a key step is to go to "],
    )
    name_prefix = _random_word_sql(
        "owner", ["", "", "", "api_", "access_", "db_", "client "]
    )
    separator = _random_word_sql(
        "sign", [' = "', ' = "', "=", ": ", '": "', '="', " = ", " ", " is "]
    )

    def build_assignment_sql(words: Sequence[str]) -> str:
        return f"{prose} || {name_prefix} || {_random_word_sql('label', words)} || {separator}"

    keywords = {*SECRET_WORDS, *PASSWORD_WORDS, *NON_SECRET_WORDS}
    contexts = {
        "prose": prose,
        "secret": build_assignment_sql(SECRET_WORDS),
        "harmless": build_assignment_sql(
            [*NON_SECRET_WORDS, "public key", "key id", "token hash", "key fingerprint"]
        ),
        "other": build_assignment_sql(
            [word for word in COMMON_WORDS if word not in keywords]
        ),
    }
    return contexts | {
        "any": _random_choice_sql("context", *contexts.values()),
        "password": build_assignment_sql(PASSWORD_WORDS),
        "address": f"{prose} || {_random_word_sql('scheme', ['postgres', 'https', 'amqp'])} || '://admin:'",
    }


def _path_expressions() -> dict[str, str]:
    paths = {
        "plain": _random_word_sql(
            "path", ["", "", "crawl", "forum/thread", "src/app.py", "notes.txt"]
        ),
        "settings": _random_word_sql(
            "path", [".env", "config/prod.yml", "deploy/values.yaml", "app/settings.py"]
        ),
        "example": _random_word_sql(
            "path", ["tests/login.py", "docs/start.md", "examples/demo.js", "README.md"]
        ),
    }
    return paths | {"any": _random_choice_sql("place", paths["plain"], *paths.values())}


def _number(salt: str, low: int, high: int) -> str:
    return f"CAST({low} + pmod(xxhash64(id, '{salt}'), {high - low + 1}) AS int)"


def _random_choice_sql(salt: str, *options: str) -> str:
    return f"element_at(array({', '.join(options)}), {_number(salt, 1, len(options))})"


def _random_word_sql(salt: str, words: Sequence[str]) -> str:
    return _random_choice_sql(salt, *(f"'{word}'" for word in words))
