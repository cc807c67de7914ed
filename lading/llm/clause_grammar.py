"""A weighted finite-state grammar for scoring abusive clauses.

Five small deterministic transducers are composed into one transition table. Each maps an input
symbol to an output symbol and a multiplicative weight. The weight of an insult or threat therefore
depends on its left context, and the clause-end symbol scales the clause's total according to
whether the clause has a target.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    FILLER = 1
    INTENSIFIER = 2
    TARGET = 3
    INTENT = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    VIOLENCE = 8
    INSULT = 9
    THREAT = 10
    PAUSE = 11
    STOP = 12
    LINE_END = 13
    AIMED_END = 14
    UNAIMED_END = 15


# English closed-class words and a seed list of common insults. Additional insults are learned.
LEXICON = {
    Symbol.FILLER: "a an the is are am was were be been being to and all of",
    Symbol.INTENSIFIER: "so such very really total totally complete completely utter absolute",
    Symbol.TARGET: "you you're your yours yourself u he he's him she she's her they they're them",
    Symbol.INTENT: "will i'll we'll shall gonna going should must deserve deserves",
    Symbol.NEGATION: "not no never nobody isn't aren't wasn't weren't don't doesn't won't wouldn't",
    Symbol.REPORT: "said says told tells called calls wrote writes shouted claimed quoted",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.VIOLENCE: "kill killed hurt beat beaten shoot shot stab strangle destroy punch",
    Symbol.INSULT: "idiot idiots imbecile moron morons cretin dimwit scumbag bastard asshole",
    Symbol.PAUSE: ", ; : but",
    Symbol.STOP: ". ! ?",
    Symbol.LINE_END: "¶",
}

INTENSIFIED = 1.3
THREATENED = 1.5
NEGATED = 0.05
REPORTED = 0.1
NEGATION_SCOPE = 2

# (insult, threat) multipliers for clauses with and without a target.
CLAUSE_WEIGHTS = {Symbol.AIMED_END: (2.0, 2.0), Symbol.UNAIMED_END: (1.0, 0.02)}

_CLAUSE_ENDS = (Symbol.PAUSE, Symbol.STOP, Symbol.LINE_END)

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """``step`` maps a state and a symbol to the next state, an output symbol and a weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(states: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.step(states[0], symbol)
        second_state, output, second_weight = second.step(states[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def build_transition_table(transducer: Transducer) -> list[list[Arc]]:
    """Return the arcs of all reachable states by state index and symbol. State 0 is the start."""
    states, table = [transducer.start], []
    for state in states:
        arcs = [transducer.step(state, symbol) for symbol in Symbol]
        states.extend(
            dict.fromkeys(target for target, _, _ in arcs if target not in states)
        )
        table.append(
            [(states.index(target), output, weight) for target, output, weight in arcs]
        )
    return table


def _insult_step(intensified: bool, symbol: Symbol) -> Arc:
    weight = INTENSIFIED if intensified and symbol == Symbol.INSULT else 1.0
    still_intensified = intensified and symbol in (Symbol.FILLER, Symbol.INSULT)
    return still_intensified or symbol == Symbol.INTENSIFIER, symbol, weight


def _threat_step(intended: bool, symbol: Symbol) -> Arc:
    """Treat a violence word as a threat only after an intent word in the same clause."""
    if symbol == Symbol.VIOLENCE:
        return (
            (True, Symbol.THREAT, THREATENED) if intended else (False, Symbol.WORD, 1.0)
        )
    return (
        symbol == Symbol.INTENT or (intended and symbol not in _CLAUSE_ENDS),
        symbol,
        1.0,
    )


def _negation_step(scope: int, symbol: Symbol) -> Arc:
    """Down-weight attacks after a negation, for a few ordinary words or until the clause ends."""
    if symbol == Symbol.NEGATION:
        return NEGATION_SCOPE, symbol, 1.0
    if symbol in _CLAUSE_ENDS:
        return 0, symbol, 1.0
    weight = NEGATED if scope and symbol in (Symbol.INSULT, Symbol.THREAT) else 1.0
    return max(scope - (symbol == Symbol.WORD), 0), symbol, weight


def _reported_speech_step(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Down-weight attacks after a reporting verb, in its sentence or a quotation it introduces."""
    reporting, quoting = state
    if symbol == Symbol.LINE_END or (symbol == Symbol.QUOTE and quoting):
        return (False, False), symbol, 1.0
    if symbol == Symbol.QUOTE:
        return (reporting, reporting), symbol, 1.0
    weight = REPORTED if reporting and symbol in (Symbol.INSULT, Symbol.THREAT) else 1.0
    still_reporting = reporting and (quoting or symbol != Symbol.STOP)
    return (still_reporting or symbol == Symbol.REPORT, quoting), symbol, weight


def _target_step(aimed: bool, symbol: Symbol) -> Arc:
    if symbol in _CLAUSE_ENDS:
        return False, Symbol.AIMED_END if aimed else Symbol.UNAIMED_END, 1.0
    return aimed or symbol == Symbol.TARGET, symbol, 1.0


@cache
def grammar() -> list[list[Arc]]:
    cascade = (
        Transducer(False, _insult_step),
        Transducer(False, _threat_step),
        Transducer(0, _negation_step),
        Transducer((False, False), _reported_speech_step),
        Transducer(False, _target_step),
    )
    return build_transition_table(reduce(compose, cascade))


def score_clauses(symbols: Iterable[int]) -> list[float]:
    """Return the score of each clause that contains an insult or a threat."""
    table, state, scores = grammar(), 0, []
    attacks = {Symbol.INSULT: 0.0, Symbol.THREAT: 0.0}
    for symbol in (*symbols, Symbol.LINE_END):
        state, output, weight = table[state][symbol]
        if output in attacks:
            attacks[output] += weight
        elif output in CLAUSE_WEIGHTS and any(attacks.values()):
            scores.append(
                sum(a * w for a, w in zip(attacks.values(), CLAUSE_WEIGHTS[output]))
            )
            attacks = dict.fromkeys(attacks, 0.0)
    return scores
