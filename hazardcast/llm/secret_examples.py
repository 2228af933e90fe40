"""Synthetic training data for the secret classifier, for use until reviewed findings exist.

All values are generated from row numbers; none is or was a real credential. Labels follow common
heuristics: random strings are secrets when assigned to a credential name or given a known key
prefix, while digests, identifiers, placeholders, words and explicit examples are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazardcast.llm.secret_model import CODE_WORDS, CONTEXT_CHARS

# Variable names, assignment syntax and file paths used as context for the generated values.
_CREDENTIAL_NAMES = (
    "api_key apiKey secret client_secret token ACCESS_TOKEN password auth".split()
)
_DIGEST_NAMES = (
    "commit sha256 md5 checksum digest etag revision request_id uuid integrity".split()
)
_NEUTRAL_NAMES = "name class title url file label".split()
_ASSIGNMENTS = (' = "', "=", ": ", '": "', " = ")
_ORDINARY_PATHS = (
    "",
    "web",
    "crawl",
    "src/app.py",
    "notes.txt",
    ".env",
    "deploy/config.yaml",
)
_TEST_PATHS = ("tests/test_login.py", "fixtures/users.json", "examples/client.js")

# Publicly documented API key prefixes.
_KEY_PREFIXES = ("ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza")


def _random_int_sql(salt: str, upper_bound: int) -> str:
    return f"int(pmod(xxhash64(draw, '{salt}'), {upper_bound}))"


def _random_choice_sql(salt: str, *choices: str) -> str:
    return f"elt(1 + {_random_int_sql(salt, len(choices))}, {', '.join(choices)})"


def _random_literal_sql(salt: str, literals: Sequence[str]) -> str:
    return f"split_part('{'|'.join(literals)}', '|', 1 + {_random_int_sql(salt, len(literals))})"


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str] = (),
    count: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Generate about ``count`` findings for ``train_forest``, with context from ``dictionary``."""
    context_words = [word for word in dictionary if word.isalpha()] or CODE_WORDS
    digest = "sha2(string(draw), 512)"
    base64 = f"left(base64(unhex({digest})), 20 + {_random_int_sql('size', 50)})"
    column_exprs = {
        **{
            f"word{n}": _random_literal_sql(f"word{n}", context_words) for n in range(4)
        },
        **{f"code{n}": _random_literal_sql(f"code{n}", CODE_WORDS) for n in range(4)},
        "hex": f"left({digest}, 8 * (3 + {_random_int_sql('size', 6)}))",
        "random": _random_choice_sql(
            "alphabet", base64, f"translate({base64}, '+/', 'Zq')"
        ),
        "uuid": r"regexp_replace(md5(string(draw)), r'(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
        "equals": _random_literal_sql("equals", _ASSIGNMENTS),
        "credential": _random_literal_sql("name", _CREDENTIAL_NAMES),
        "ordinary": _random_literal_sql("path", _ORDINARY_PATHS),
        "anywhere": _random_literal_sql("path", _ORDINARY_PATHS + _TEST_PATHS),
    }
    code_cols = "code0, code1, code2, code3"
    secret_context = "credential || equals"
    key = _random_choice_sql("key", "hex", "hex", "random", "random", "uuid")
    prefixed_key = _random_choice_sql(
        "prefixed",
        f"{_random_literal_sql('prefix', _KEY_PREFIXES)} || random",
        "'AKIA' || upper(left(translate(random, '+/', 'ZQ'), 16))",
    )
    placeholder = _random_choice_sql(
        "wordy",
        f"concat_ws({_random_literal_sql('joint', ['_', '-', '/', '.'])}, {code_cols})",
        f"upper(concat_ws('_', {code_cols}))",
        f"replace(initcap(concat_ws(' ', {code_cols})), ' ')",
        "code0 || code1 || code2",
        f"repeat({_random_literal_sql('filler', ['x', 'X', '0', '*'])}, 8 + {_random_int_sql('size', 33)})",
    )
    compound = "concat(word0, reverse(word1), word2, reverse(word3), word1)"
    long_word = _random_choice_sql(
        "case", compound, f"initcap({compound})", f"upper({compound})"
    )
    identifier = _random_choice_sql(
        "plain", "hex", "uuid", "translate(hex, 'abcdef', '135790')"
    )
    neutral_context = _random_choice_sql(
        "unnamed", "''", f"{_random_literal_sql('name', _NEUTRAL_NAMES)} || equals"
    )
    digest_context = f"""{_random_literal_sql("name", _DIGEST_NAMES)} || {_random_choice_sql("gap", "equals", "' '")}"""
    # Each template is (is_secret, text before, value, text after, path).
    templates = [
        (True, secret_context, key, "''", "ordinary"),
        (True, secret_context, key, "'\"'", "ordinary"),
        (
            True,
            secret_context,
            f"left(random, 8 + {_random_int_sql('size', 9)}) || '7'",
            "''",
            "ordinary",
        ),
        (True, "'Authorization: Bearer '", key, "''", "ordinary"),
        (
            True,
            _random_choice_sql("named", secret_context, "''"),
            prefixed_key,
            "''",
            "ordinary",
        ),
        (
            True,
            r"'-----BEGIN PRIVATE KEY-----\n'",
            r"repeat(random || '\n', 20)",
            "''",
            "ordinary",
        ),
        (False, digest_context, key, "''", "anywhere"),
        (False, neutral_context, identifier, "''", "anywhere"),
        (False, secret_context, placeholder, "''", "anywhere"),
        (False, neutral_context, placeholder, "''", "anywhere"),
        (False, neutral_context, long_word, "''", "anywhere"),
        (False, f"'example ' || {secret_context}", key, "''", "anywhere"),
        (False, secret_context, key, "' # dummy'", "anywhere"),
        (False, secret_context, key, "''", _random_literal_sql("path", _TEST_PATHS)),
    ]
    findings_sql = ", ".join(f"""struct(
            {value} AS value,
            right(concat_ws(' ', word0, word1, {before}), {CONTEXT_CHARS}) AS before,
            concat_ws(' ', {after}, word2, word3) AS after, {path} AS path, {label} AS is_secret
        )""" for label, before, value, after, path in templates)
    return (
        spark.range(-(-count // len(templates)), numPartitions=1)
        .selectExpr(f"xxhash64(id, {seed}) AS draw")
        .selectExpr("draw", *(f"{sql} AS {name}" for name, sql in column_exprs.items()))
        .selectExpr(f"inline(array({findings_sql}))")
    )
