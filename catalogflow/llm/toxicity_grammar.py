"""A weighted finite-state grammar for detecting verbal attacks.

A clause is represented as a sequence of word classes. Five small transducers are composed: two recognise insults and
threats and emit ATTACK, and three scale an attack's weight for targeting, negation and reported speech.
Weights are multiplied along the cascade, and a clause's score is the sum of its attack weights.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

SYMBOLS = range(20)
(
    OTHER,
    INSULT,
    SLIGHT,
    INTENSIFIER,
    HARM,
    HARM_OR_GIFT,
    INTENT,
    PARTITIVE,
    ARTICLE,
    TARGET,
) = SYMBOLS[:10]
YOU, SUBJECT, RECIPIENT, NEGATION, SPEAKER, REPORT, QUOTE, PAUSE, UNAIMED, ATTACK = (
    SYMBOLS[10:]
)

# A clause can only match if it contains one of these symbols.
TRIGGERS = (INSULT, SLIGHT, HARM, HARM_OR_GIFT)

# Built-in English words for each class. Additional insults, in any language, are learned from labels.
WORD_CLASSES = {
    INSULT: """
        asshole assholes bastard bastards bitch cretin dimwit dumbass fool fools idiot idiots imbecile jerk loser
        losers moron morons scum scumbag
    """,
    SLIGHT: "dumb idiotic moronic pathetic stupid worthless",
    INTENSIFIER: "absolute complete damn filthy fucking really such total totally utter",
    HARM: "beat choke destroy hang hurt kill murder punch slap stab strangle",
    HARM_OR_GIFT: "burn shoot",
    INTENT: "going gonna i'll shall should we'll will",
    PARTITIVE: "all both each every last of one single",
    ARTICLE: "a an another some",
    TARGET: "him her them your yourself yourselves",
    YOU: "you",
    SUBJECT: "he he's she she's they they're you're",
    NEGATION: "ain't aren't can't don't hardly isn't never nobody not wasn't won't wouldn't",
    SPEAKER: "i i've we we've",
    REPORT: "accused alleged called claimed claims quoted reported said says shouted wrote",
}

# The number of following words a cue applies to, and the multipliers for an attack's weight.
MAX_TOKEN_DISTANCE = 4
STRESSED = 1.5
THREAT = 0.5
ANNOUNCED_THREAT = 3.0
AIMED = 2.5
DENIED = 0.1
REPORTED = 0.15

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. `step` maps (state, symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, which takes this transducer's output as its input."""

        def step(states: tuple, symbol: int) -> Arc:
            first_state, first_output, first_weight = self.step(states[0], symbol)
            second_state, output, second_weight = other.step(states[1], first_output)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)


class Grammar:
    """A transducer compiled into a transition table over its reachable states."""

    def __init__(self, transducer: Transducer):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[list[tuple[int, float]]] = []
        for state in states:
            self._arcs.append([])
            for symbol in SYMBOLS:
                next_state, output, weight = transducer.step(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                self._arcs[-1].append(
                    (state_ids[next_state], weight if output == ATTACK else 0.0)
                )

    def score(self, symbols: Iterable[tuple[int, float]]) -> float:
        """Return a clause's total attack weight, given the output of `clause_symbols`."""
        state, total = 0, 0.0
        for symbol, word_weight in symbols:
            state, weight = self._arcs[state][symbol]
            total += weight * word_weight
        return total


def clause_symbols(
    words: Iterable[tuple[int, float, bool, bool]],
) -> Iterator[tuple[int, float]]:
    """Convert per-word (class, weight, is_quoted, after_pause) tuples into (symbol, weight) input for the grammar.

    TARGET or YOU directly before an article becomes RECIPIENT, as it may be an indirect object: 'shoot you an email'.
    """
    in_quotes = False
    for (symbol, weight, is_quoted, after_pause), next_word in pairwise(
        [*words, (OTHER, 1.0, False, False)]
    ):
        if after_pause:
            yield PAUSE, 1.0
        if is_quoted != in_quotes:
            in_quotes = is_quoted
            yield QUOTE, 1.0
        is_recipient = (
            symbol in (TARGET, YOU) and next_word[0] == ARTICLE and not next_word[-1]
        )
        yield RECIPIENT if is_recipient else symbol, weight


def build_cascade() -> list[Transducer]:
    """Return the five transducers in composition order. Each consumes the output of the previous one."""
    return [
        Transducer(False, _insult_transition),
        Transducer((0, 0.0, False), _threat_transition),
        Transducer(0, _target_transition),
        Transducer((0, False), _negation_transition),
        Transducer((False, False, OTHER), _reported_speech_transition),
    ]


@cache
def attack_grammar() -> Grammar:
    """Compose the transducers from `build_cascade` into a single grammar."""
    return Grammar(reduce(Transducer.then, build_cascade()))


def _insult_transition(stressed: bool, symbol: int) -> Arc:
    """Emit ATTACK for an insult and UNAIMED for a slight, upweighted directly after an intensifier, insult or slight."""
    if symbol in (INSULT, SLIGHT):
        return (
            True,
            ATTACK if symbol == INSULT else UNAIMED,
            STRESSED if stressed else 1.0,
        )
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[int, float, bool], symbol: int) -> Arc:
    """Emit ATTACK when a harm verb's object is a person (including 'all of you'), upweighted after an intent word."""
    intent_reach, pending_weight, allows_recipient = state
    if pending_weight and (
        symbol in (TARGET, YOU) or (symbol == RECIPIENT and not allows_recipient)
    ):
        return (0, 0.0, False), ATTACK, pending_weight
    if pending_weight and symbol == PARTITIVE:
        return state, symbol, 1.0
    if symbol in (HARM, HARM_OR_GIFT):
        return (
            (0, ANNOUNCED_THREAT if intent_reach else THREAT, symbol == HARM_OR_GIFT),
            HARM,
            1.0,
        )
    return (
        (
            MAX_TOKEN_DISTANCE if symbol == INTENT else max(intent_reach - 1, 0),
            0.0,
            False,
        ),
        symbol,
        1.0,
    )


def _target_transition(reach: int, symbol: int) -> Arc:
    """Upweight insults that closely follow a reference to a person.

    Slights only count as attacks in this position, so calling a plan stupid does not match.
    """
    if symbol in (TARGET, YOU, SUBJECT, RECIPIENT):
        return MAX_TOKEN_DISTANCE, symbol, 1.0
    if reach and symbol in (ATTACK, UNAIMED):
        return reach - 1, ATTACK, AIMED
    return 0 if symbol == HARM else max(reach - 1, 0), symbol, 1.0


def _negation_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Downweight an attack shortly after a negation, unless a pause intervenes or it is direct address: 'you idiot'."""
    reach, is_direct_address = state
    if symbol == NEGATION:
        return (MAX_TOKEN_DISTANCE, False), symbol, 1.0
    if not reach or symbol == PAUSE or (is_direct_address and symbol == ATTACK):
        return (0, False), symbol, 1.0
    is_direct_address = symbol == YOU or (is_direct_address and symbol == INTENSIFIER)
    return (reach - 1, is_direct_address), symbol, DENIED if symbol == ATTACK else 1.0


def _reported_speech_transition(state: tuple[bool, bool, int], symbol: int) -> Arc:
    """Downweight attacks inside quotation marks or after a reporting verb whose subject is not the writer.

    Reported speech ends at a pause, unless the pause directly follows the reporting verb.
    """
    in_reported_speech, in_quotes, previous_symbol = state
    if symbol == REPORT and previous_symbol != SPEAKER:
        in_reported_speech = True
    elif symbol == PAUSE and previous_symbol != REPORT:
        in_reported_speech = False
    in_quotes = in_quotes != (symbol == QUOTE)
    weight = REPORTED if symbol == ATTACK and (in_reported_speech or in_quotes) else 1.0
    return (
        (
            in_reported_speech,
            in_quotes,
            symbol if symbol in (SPEAKER, REPORT) else OTHER,
        ),
        symbol,
        weight,
    )
