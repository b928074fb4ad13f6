"""Fixed vocabularies, weights and patterns that define the detector's results.

Every value here is part of the detection semantics: changing a term, its
position or a weight changes which messages score and how.  Lists whose order
matters say so.
"""

from __future__ import annotations

# Urgency keywords reported in an intent's urgency_signals, in report order.
URGENCY_TERMS = (
    "urgent", "immediate", "asap", "emergency", "critical",
    "24 hours", "24h", "hours left", "deadline", "expire",
    "suspend", "closure", "terminate", "act now", "hurry",
    "limited time", "expires today", "final notice", "last chance",
)

# Authority keywords reported in an intent's authority_signals, in report order.
AUTHORITY_TERMS = (
    "security team", "it department", "help desk", "support team",
    "admin", "administrator", "bank", "irs", "government",
    "microsoft", "apple", "google", "amazon", "paypal", "linkedin",
    "facebook", "instagram", "twitter", "github", "gitlab",
    "security", "compliance", "legal", "hr", "human resources",
    "verification", "account team", "billing", "fraud prevention",
)

# Action keywords; the first one in this order (not text order) that occurs
# anchors the quoted requested_action passage.
ACTION_TERMS = (
    "click", "verify", "confirm", "update", "provide", "enter",
    "submit", "login", "sign in", "download", "open", "visit",
    "go to", "follow", "access", "reset", "change", "validate",
    "authenticate", "unlock", "restore", "activate",
)

# Team names a message can claim to come from; the first in this order that
# occurs is the claimed identity, shown title-cased.
IDENTITY_PHRASES = (
    "security team", "support team", "admin team", "it team",
    "help desk", "customer service", "verification team",
    "fraud team", "compliance team", "billing department",
)

# Scoring lexicons: what a claimed identity, an urgency signal, an authority
# signal, a link target or a requested action must contain for its factor to
# fire.  These differ from the extraction lists above on purpose.
IDENTITY_MISMATCH_TERMS = ("security", "support", "admin", "billing", "verify", "account")

URGENCY_HIGH_TERMS = (
    "urgent", "immediate", "now", "asap", "emergency", "critical",
    "24 hours", "24h", "hours", "deadline", "expire", "suspend",
    "closure", "terminate", "act now", "hurry", "limited time",
)

AUTHORITY_SPOOF_TERMS = (
    "security team", "it department", "help desk", "support team",
    "admin", "administrator", "bank", "irs", "government",
    "microsoft", "apple", "google", "amazon", "paypal", "linkedin",
    "facebook", "instagram", "twitter", "github", "gitlab",
    "security", "compliance", "legal", "hr", "human resources",
)

PAYLOAD_LINK_TERMS = (
    "verify", "login", "signin", "account", "secure", "update",
    "confirm", "validate", "authenticate", "reset", "recover",
    "unlock", "restore", "activate", "verify-account", "secure-",
)

ACTION_REQUEST_TERMS = (
    "click", "verify", "confirm", "update", "provide", "enter",
    "submit", "login", "sign in", "download", "open", "visit",
    "go to", "follow", "access", "reset", "change",
)

# The five risk factors in breakdown order, with their default weights.
FACTOR_NAMES = (
    "claimed_identity_mismatch",
    "urgency_high",
    "authority_spoof",
    "payload_links",
    "action_request",
)
DEFAULT_WEIGHTS = {
    "claimed_identity_mismatch": 25,
    "urgency_high": 30,
    "authority_spoof": 20,
    "payload_links": 15,
    "action_request": 10,
}
SCORE_CAP = 100

# Risk bands: HIGH at or above 70, MEDIUM at or above 40, LOW above 0.
HIGH_AT = 70
MEDIUM_AT = 40

# Characters before and after the first action keyword that its quoted
# passage spans.
ACTION_CONTEXT_BEFORE = 20
ACTION_CONTEXT_AFTER = 50

# Java regex character class equal to Python's str.isspace() set: with (?U)
# \s is Unicode White_Space, and the four separators U+001C..U+001F are added.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# http(s) link pattern: scheme is case-sensitive, a link ends at white space
# or at one of  < > " { } | \ ^ ` [ ]
LINK_PATTERN = r"(?U)https?://[^\s\x{1c}-\x{1f}<>\"{}|\\^`\[\]]+"

# HTML to text, applied in this order.
HTML_BLOCK_PATTERN = r"(?isU)<(script|style)[^>]*>.*?</\1>"
HTML_BREAK_PATTERN = r"(?iU)<br[\s\x{1c}-\x{1f}]*/?>"
HTML_TAG_PATTERN = r"<[^>]+>"
# Put behind the '<' of a script or style tag that is never closed, until tags are
# removed: a code point that no text uses.
OPEN_BLOCK_MARK = "\ufdd0"

# Classifier tokens: maximal runs of two or more Unicode letters, digits or
# underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
VOCABULARY_SIZE = 1000

# Text lifted from a labeled corpus into a message gets this sender.
LIFTED_SENDER = "unknown@example.com"

# Seed of the seeded splits and samples.
DEFAULT_SEED = 42
