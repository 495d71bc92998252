"""A weighted grammar for abusive clauses, composed from five transducers over word classes.

The first two match insults and threats. The others adjust a match's weight by context: higher if it
targets someone, and much lower if it is negated, quoted or in reported speech.
"""

import re
from collections.abc import Iterator, Mapping
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import ahocorasick

from msgledger.llm.transducers import Arc, Transducer

WORD = "word"
INSULT = "insult"
INTENSIFIER = "intensifier"
INTENT = "intent"
HARM = "harm"
TARGET = "target"
NEGATOR = "negator"
REPORT = "report"
QUOTE = "quote"
END = "end"
ABUSE, THREAT = "abuse", "threat"
MATCH_SYMBOLS = (ABUSE, THREAT)
SYMBOLS = (
    WORD,
    INSULT,
    INTENSIFIER,
    INTENT,
    HARM,
    TARGET,
    NEGATOR,
    REPORT,
    QUOTE,
    END,
    *MATCH_SYMBOLS,
)

# English function words and punctuation, by class.
ENGLISH_CLASSES = {
    INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    INTENT: "will shall gonna going should i'll we'll",
    HARM: "kill murder hurt stab shoot strangle punch hang burn rape",
    TARGET: "you you're your yourself yourselves",
    NEGATOR: "not never no nobody isn't aren't wasn't weren't don't doesn't won't wouldn't",
    REPORT: "said says wrote writes called calls claimed claims shouted told alleged reported",
    QUOTE: '" “ ” „ « »',
    END: ". ! ? ; but",
}

# A lexicon entry ending in this wildcard matches every word with that prefix.
STEM_WILDCARD = "*"

THREAT_WEIGHT = 2.0
INTENSIFIER_WEIGHT = 1.5
TARGET_WEIGHT = 2.5
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1
NEGATION_WINDOW = 4
MAX_THREAT_GAP = 2

_TOKEN = re.compile(r"[^\W_]+(?:['’][^\W_]+)?|[^\w\s]")


class Clause(NamedTuple):
    """A lowercased matching clause and the weight of its path through the grammar."""

    text: str
    weight: float


def _insults(stressed: bool, symbol: str) -> Arc:
    if symbol == INSULT:
        return Arc(True, ABUSE, INTENSIFIER_WEIGHT if stressed else 1.0)
    return Arc(symbol == INTENSIFIER, symbol)


def _threat_transition(state: tuple[str, int], symbol: str) -> Arc:
    """Match a harm verb, used as an imperative or after an intent word, followed by a target.

    The state holds the next expected symbol and the number of tokens that may still be skipped.
    """
    expected, remaining_gap = state
    if symbol in (END, QUOTE):
        return Arc((HARM, 1), symbol)
    if symbol == INTENT:
        return Arc((HARM, MAX_THREAT_GAP), symbol)
    if symbol == expected == HARM:
        return Arc((TARGET, MAX_THREAT_GAP), symbol)
    if symbol == expected == TARGET:
        return Arc((INTENT, 0), THREAT, THREAT_WEIGHT)
    return Arc((expected, remaining_gap - 1) if remaining_gap else (INTENT, 0), symbol)


def _target_transition(aimed: bool, symbol: str) -> Arc:
    if symbol == END:
        return Arc(False, symbol, TARGET_WEIGHT if aimed else 1.0)
    return Arc(aimed or symbol in (TARGET, THREAT), symbol)


def _negation_transition(reach: int, symbol: str) -> Arc:
    if symbol in (NEGATOR, END):
        return Arc(NEGATION_WINDOW if symbol == NEGATOR else 0, symbol)
    return Arc(
        max(reach - 1, 0),
        symbol,
        NEGATION_WEIGHT if reach and symbol in MATCH_SYMBOLS else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    quoted, reported = state
    next_state = (
        quoted != (symbol == QUOTE),
        symbol == REPORT or (reported and symbol != END),
    )
    return Arc(
        next_state,
        symbol,
        (
            REPORTED_SPEECH_WEIGHT
            if (quoted or reported) and symbol in MATCH_SYMBOLS
            else 1.0
        ),
    )


def build_transducer_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    rules = (
        (False, _insults),
        ((HARM, 1), _threat_transition),
        (False, _target_transition),
        (0, _negation_transition),
        ((False, False), _reported_speech_transition),
    )
    return [
        Transducer.from_rule(initial_state, SYMBOLS, rule)
        for initial_state, rule in rules
    ]


@cache
def grammar() -> Transducer:
    return reduce(Transducer.compose, build_transducer_cascade())


class ClauseMatcher:
    """Matches text against the grammar. ``insults`` maps words and stems to their weights."""

    def __init__(
        self, insults: Mapping[str, float], classes: Mapping[str, str] = ENGLISH_CLASSES
    ):
        self._insults = insults
        self._classes = {
            word: name for name, words in classes.items() for word in words.split()
        }
        stems = (term for term in insults if term.endswith(STEM_WILDCARD))
        self._stem_lengths = sorted({len(stem) - 1 for stem in stems})
        self._read = lru_cache(maxsize=1 << 16)(self._classify)
        self._triggers = ahocorasick.Automaton()
        for term in (*insults, *classes.get(HARM, "").split()):
            self._triggers.add_word(term.removesuffix(STEM_WILDCARD), None)
        self._triggers.make_automaton()

    def clauses(self, text: str) -> list[Clause]:
        """Return the matching clauses in ``text``. Clauses and quotations never span lines."""
        arcs, matches = grammar().arcs, []
        for line in self._lines_with_triggers(text):
            tokens = [*_TOKEN.findall(line), ""]
            state, start, score = 0, 0, 0.0
            for index, (symbol, weight) in enumerate(map(self._read, tokens)):
                state, output, arc_weight = arcs[state][symbol]
                if output in MATCH_SYMBOLS:
                    score += weight * arc_weight
                elif output == END:
                    if score:
                        matches.append(
                            Clause(" ".join(tokens[start:index]), score * arc_weight)
                        )
                    start, score = index + 1, 0.0
        return matches

    def terms(self, text: str) -> set[str]:
        """Return the lexicon entries that occur in ``text``."""
        tokens = set(_TOKEN.findall(" ".join(self._lines_with_triggers(text))))
        return {term for token in tokens for term in self._entries(token)}

    def _lines_with_triggers(self, text: str) -> Iterator[str]:
        """Yield lowercased lines containing an insult or harm verb, as no other line can match."""
        if len(self._triggers):
            yield from (
                line
                for line in text.lower().split("\n")
                if any(self._triggers.iter(line))
            )

    def _classify(self, token: str) -> tuple[str, float]:
        """Return a token's symbol and weight. The empty token is the end-of-line sentinel."""
        if symbol := self._classes.get(token.replace("’", "'")) if token else END:
            return symbol, 1.0
        weights = [self._insults[term] for term in self._entries(token)]
        return (INSULT, max(weights)) if weights else (WORD, 1.0)

    def _entries(self, token: str) -> list[str]:
        stems = (
            token[:n] + STEM_WILDCARD for n in self._stem_lengths if n <= len(token)
        )
        return [term for term in (token, *stems) if term in self._insults]
