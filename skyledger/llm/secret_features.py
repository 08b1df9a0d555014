"""The regex that matches candidate secrets, and the Spark SQL features used to classify them."""

from __future__ import annotations

from collections.abc import Iterable

# Number of context characters on each side of a candidate.
CONTEXT_CHARS = 32

# Keywords that indicate a credential, a harmless id or checksum, and a placeholder, respectively.
SECRET_WORDS = (
    "api_key",
    "apikey",
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
DIGEST_WORDS = (
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "id",
    "integrity",
    "md5",
    "sha1",
    "sha256",
    "uuid",
)
PLACEHOLDER_WORDS = (
    "changeme",
    "dummy",
    "example",
    "fake",
    "insert",
    "placeholder",
    "redacted",
    "sample",
    "test",
    "your",
)
# Common code and configuration words, added to every dictionary.
PLAIN_WORDS = (
    *(
        "access",
        "account",
        "address",
        "client",
        "config",
        "context",
        "database",
        "default",
        "environ",
        "factory",
    ),
    *(
        "handler",
        "header",
        "here",
        "index",
        "manager",
        "message",
        "name",
        "private",
        "provider",
        "public",
    ),
    *(
        "request",
        "response",
        "server",
        "service",
        "session",
        "settings",
        "string",
        "user",
        "value",
        "version",
    ),
)
# Prefixes of common service access tokens, JWTs and private keys.
_KNOWN_PREFIX = r"A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|hf_|sk-|[sr]k_live_|xox[abprs]-|eyJ|-----BEGIN"

_TOKEN_CHAR = r"[\w+/-]"
_VALUE_CHAR = r"[^\s\x22\x27,;<>(){}\[\]]"
_PASSWORD_DELIMITERS = r"\s\x22\x27@/:"
_PEM_MARKER_SUFFIX = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_HEADER = (
    r"(?:\s|\\[rn]){1,32}+(?:Comment|DEK-Info|Proc-Type|Version): [^\r\n\\]{0,100}+"
)
# A value follows an assignment operator, or an XML tag or CLI option with a credential-like name.
_SECRET_KEYWORD = r"(?i:key|passwd|password|secret|token)"
_ASSIGNMENT_PREFIX = (
    rf"(?:[=:]|=>|{_SECRET_KEYWORD}>|--{_SECRET_KEYWORD} )[ \t]{{0,12}}\\?[\x22\x27]?"
)
# The long lookbehind is expensive, so skip it for a word that follows another: that can only be a CLI option value.
_VALUE_START = rf"(?:(?<!\w )(?<={_ASSIGNMENT_PREFIX})|(?<=--{_SECRET_KEYWORD} ))"
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR})(?=\S{{6}})(?:"
    # A PEM private key, including its BEGIN/END markers and headers.
    rf"-----BEGIN {_PEM_MARKER_SUFFIX}(?:{_PEM_HEADER}){{0,8}}+(?:[\w+/=\s\\]*+-----END {_PEM_MARKER_SUFFIX}|\s*+[\w+/=\r\n]*+)"
    # A three-part JWT.
    r"|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+"
    # A password in a URL, or any other assigned value. The search for @ stops at the next equals sign unless it
    # started at a colon; otherwise every assignment in minified code would trigger a scan to the end.
    rf"|{_VALUE_START}(?:(?:(?<=:)[^{_PASSWORD_DELIMITERS}]{{6,}}+|[^={_PASSWORD_DELIMITERS}]{{6,}}+)(?=@)"
    # Exclude the backslash of an escaped closing quote from the value.
    rf"|(?!//){_VALUE_CHAR}{{8,}}(?!(?<=\\)[\x22\x27]))"
    # A long token that is not an ordinary word.
    rf"|(?={_TOKEN_CHAR}{{16}})(?![A-Za-z][a-z]*+(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++={{0,2}})"
)


def build_feature_sql(
    dictionary: Iterable[str], value: str, before: str, after: str, path: str
) -> dict[str, str]:
    """Map each feature name to its SQL, given non-null SQL expressions for a finding's four text fields."""
    words = [*dictionary, *SECRET_WORDS, *PLACEHOLDER_WORDS, *PLAIN_WORDS]
    ngrams = {
        word[start : start + 4]
        for word in map(str.lower, words)
        for start in range(len(word) - 3)
    }
    known_ngrams_sql = ", ".join(
        f"'{ngram}'" for ngram in sorted(ngrams) if ngram.isalpha()
    )
    length = f"greatest(length({value}), 1)"

    def match_ratio(pattern: str) -> str:
        return f"regexp_count({value}, r'{pattern}') / {length}"

    def ngram_ratio(size: int, predicate: str) -> str:
        value_ngrams = (
            f"regexp_extract_all(lower({value}), r'(?s)(?=(.{{{size}}})).', 1)"
        )
        return f"size(filter({value_ngrams}, run -> {predicate})) / greatest(length({value}) - {size - 1}, 1)"

    def has_match(text: str, pattern: str) -> str:
        return f"int({text} RLIKE r'{pattern}')"

    return {
        "length": f"length({value})",
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "signs": match_ratio("[^A-Za-z0-9]"),
        "hexadecimal": has_match(value, "^[0-9a-fA-F-]*+$"),
        "class_transitions": match_ratio("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        "counting_transitions": ngram_ratio(
            2, "ascii(substring(run, 2)) - ascii(run) IN (0, 1)"
        ),
        "dictionary_coverage": ngram_ratio(4, f"run IN ({known_ngrams_sql})"),
        "known_prefix": has_match(value, f"^(?:{_KNOWN_PREFIX})"),
        "live_path": has_match(path, r"(?i)\.env|conf|cred|deploy|prod|secret|setting"),
        "sample_path": has_match(
            path, r"(?i)docs?/|example|fixture|lock|mock|readme|sample|test"
        ),
        "after_secret_word": has_match(
            before, rf"(?i)(?:{'|'.join(SECRET_WORDS)})\w*+\W*+(?:\w++\W*+)?$"
        ),
        "after_digest_word": has_match(
            before, rf"(?i)(?<![a-z])(?:{'|'.join(DIGEST_WORDS)})\W++(?:is\W++)?$"
        ),
        "assigned": has_match(before, r"[=:]\W*+$"),
        "before_host": has_match(after, "^@"),
    }
