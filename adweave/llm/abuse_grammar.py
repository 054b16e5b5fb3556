"""Pattern grammar for detecting abusive clauses: five weighted transducers and their seed words.

Each transducer reads and emits word classes and resets to its initial state at the end of a clause.
In their composition, only an arc that completes an insult or a threat has a positive weight.
"""

from __future__ import annotations

from functools import reduce

from adweave.llm.transducers import Transducer

(
    WORD,
    STOP,
    QUOTE,
    REPORTING,
    NEGATION,
    TARGET,
    INSULT,
    VIOLENCE,
    AIMED_INSULT,
    THREAT,
) = range(10)

_NUM_SYMBOLS = 10

# English seed words for each class. Insults in any language are also learned from labels.
SEED_WORDS = {
    REPORTING: """said says say saying wrote writes told tells called calls shouted yelled claimed
        claims quoted tweeted posted reported testified alleged""",
    NEGATION: """not no never nobody neither nor hardly isn't aren't wasn't weren't don't doesn't
        didn't won't wouldn't can't cannot shouldn't""",
    TARGET: "you you're your yours yourself yourselves u ur he he's him she she's her they're them",
    VIOLENCE: "kill murder stab shoot strangle choke hurt punch rape lynch torture behead",
    INSULT: """asshole bastard bitch clown coward creep cretin disgusting dumb fool freak garbage
        idiot idiots imbecile jerk loser losers moron morons pathetic pig scum slut stupid trash
        ugly useless vermin whore worthless""",
}

CLAUSE_DELIMITERS = ".!?;\n"

# Forward scope in tokens: of a negation or target, and from a violent verb to its object.
_SCOPE_TOKENS = 4
_OBJECT_SCOPE_TOKENS = 2

# Multipliers applied to a match's score.
_REPORTED_MULTIPLIER = 0.15
_NEGATED_MULTIPLIER = 0.1
_TARGETED_MULTIPLIER = 4.0
_THREAT_WEIGHT = 1.5


def reported_speech_rule(state: str, symbol: int) -> tuple[str, int, float]:
    """Down-weight tokens after a reporting verb, until the end of the quotation or clause."""
    if symbol == STOP or (state, symbol) == ("quoting", QUOTE):
        return "direct", symbol, 1.0
    transitions = {("direct", REPORTING): "reporting", ("reporting", QUOTE): "quoting"}
    return (
        transitions.get((state, symbol), state),
        symbol,
        1.0 if state == "direct" else _REPORTED_MULTIPLIER,
    )


def negation_rule(reach: int, symbol: int) -> tuple[int, int, float]:
    """Within a negation's scope, down-weight insults and treat violent verbs as plain words."""
    output_symbol = WORD if reach and symbol == VIOLENCE else symbol
    weight = _NEGATED_MULTIPLIER if reach and symbol == INSULT else 1.0
    return _update_scope(reach, symbol, NEGATION, _SCOPE_TOKENS), output_symbol, weight


def target(reach: int, symbol: int) -> tuple[int, int, float]:
    """Mark an insult as targeted if it closely follows a reference to a person."""
    output_symbol = AIMED_INSULT if reach and symbol == INSULT else symbol
    return _update_scope(reach, symbol, TARGET, _SCOPE_TOKENS), output_symbol, 1.0


def threat_rule(reach: int, symbol: int) -> tuple[int, int, float]:
    """Match a violent verb whose object is a person."""
    if reach and symbol == TARGET:
        return 0, THREAT, _THREAT_WEIGHT
    return _update_scope(reach, symbol, VIOLENCE, _OBJECT_SCOPE_TOKENS), symbol, 1.0


def insult_rule(state: int, symbol: int) -> tuple[int, int, float]:
    """Score insults (targeted ones higher), pass threats through, and give the rest weight 0."""
    return (
        state,
        symbol,
        {INSULT: 1.0, AIMED_INSULT: _TARGETED_MULTIPLIER, THREAT: 1.0}.get(symbol, 0.0),
    )


def _update_scope(
    reach: int, symbol: int, trigger_symbol: int, scope_tokens: int
) -> int:
    if symbol == trigger_symbol:
        return scope_tokens
    return 0 if symbol == STOP else max(0, reach - 1)


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    stages = [
        (reported_speech_rule, "direct"),
        (negation_rule, 0),
        (target, 0),
        (threat_rule, 0),
        (insult_rule, 0),
    ]
    return reduce(
        Transducer.then, [Transducer.of_rule(*stage, _NUM_SYMBOLS) for stage in stages]
    )
