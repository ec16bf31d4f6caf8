"""Recover who said what from plain-text chat transcripts.

Transcripts mark speakers in many ways, and some turns not at all. A hidden Markov model
reads a transcript line by line: its states say which role speaks and whether the line
opens a turn, its signs are the speaker marker and the look of the line. The most likely
path of states (Viterbi) gives the turns, which are then written in one canonical form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger._workers import ship_by_value

ship_by_value(__name__)

ROLES = ("system", "user", "assistant")
# What transcripts call the speakers, in lower case.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "me", "customer", "visitor"),
    "assistant": ("assistant", "ai", "a", "answer", "bot", "model", "agent"),
}
_SPEAKER = {name: role for role, names in SPEAKERS.items() for name in names}
_MARKER = re.compile(r"\s*[\[<#*|(]*\s*([A-Za-z]{1,12})\s*[\]>*|)]*\s*(?::\s*[*]*|(?<=[\]>|])|$)\s*")
# States: each role, first continuing a turn, then opening one.
STATES = len(ROLES) * 2
SIGNS = 4 * 2 * 2


@dataclass(frozen=True)
class TranscriptModel:
    start: tuple[float, ...]
    moves: tuple[tuple[float, ...], ...]
    signs: tuple[tuple[float, ...], ...]


def _marker(line: str) -> tuple[int, int]:
    """The role that a line's marker names (0 for none, else its place in ROLES from 1), and
    where the text after the marker starts."""
    match = _MARKER.match(line)
    role = _SPEAKER.get(match.group(1).lower()) if match else None
    return (ROLES.index(role) + 1, match.end()) if role else (0, 0)


def line_signs(lines: list[str]) -> list[int]:
    """One number for each line: its marker, whether a blank line precedes it, and whether it is blank."""
    blank = [not line.strip() for line in lines]
    return [_marker(line)[0] * 4 + 2 * (k > 0 and blank[k - 1]) + blank[k] for k, line in enumerate(lines)]


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _signs_of(texts: pa.Array) -> pa.Array:
    return pa.array([line_signs(t.as_py().split("\n")) for t in texts], pa.list_(pa.int32()))


def fit_transcript_model(transcripts: DataFrame) -> TranscriptModel:
    """Learn from ``transcripts(text, states)``, where ``states`` holds a state for each line:
    twice the role's place in ROLES, and one more if the line opens a turn. Every line with
    a state counts, unless the line before it has none; one is added to each count. Rows
    with a NULL, or with as many states as lines do not have, are left out."""
    known = transcripts.filter("text is not null and states is not null").select("states", _signs_of("text").alias("signs"))
    steps = known.filter("size(states) = size(signs)").select(F.explode(F.arrays_zip(
        F.concat(F.array(F.lit(STATES)), F.slice("states", F.lit(1), F.size("states") - 1)).alias("before"), "states", "signs")).alias("s")).filter("s.before is not null and s.states is not null")
    counts = steps.groupBy(F.col("s")["before"].alias("before"), F.col("s")["states"].alias("state"), F.col("s")["signs"].alias("sign")).count()
    moves, signs = np.ones((STATES + 1, STATES)), np.full((STATES, SIGNS), 0.1)
    for before, state, sign, n in counts.collect():
        moves[before, state] += n
        signs[state, sign] += n
    moves, signs = (np.log(x / x.sum(axis=1, keepdims=True)) for x in (moves, signs))
    return TranscriptModel(tuple(moves[-1]), tuple(map(tuple, moves[:-1])), tuple(map(tuple, signs)))


def best_states(signs: list[int], model: TranscriptModel) -> list[int]:
    """The most likely state of each line. Of equally likely ones, the first."""
    moves, looks = np.array(model.moves), np.array(model.signs)
    score, back = np.array(model.start) + looks[:, signs[0]], []
    for sign in signs[1:]:
        paths = score[:, None] + moves
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + looks[:, sign]
    states = [int(score.argmax())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def parse_transcript(text: str, model: TranscriptModel) -> list[dict[str, str]]:
    """The turns of one transcript, without markers and surrounding white space."""
    lines = text.split("\n")
    turns: list[tuple[int, list[str]]] = []
    for line, state in zip(lines, best_states(line_signs(lines), model), strict=True):
        role, opens = divmod(state, 2)
        if opens or not turns or turns[-1][0] != role:
            turns.append((role, []))
        begun = any(said.strip() for said in turns[-1][1])
        turns[-1][1].append(line if begun else line[_marker(line)[1]:])
    spoken = ((ROLES[role], "\n".join(said).strip()) for role, said in turns)
    return [{"role": role, "text": said} for role, said in spoken if said]


def transcript_turns(model: TranscriptModel, text: Column | str) -> Column:
    """The turns of a transcript as ``array<struct<role, text>>``. A transcript that is NULL or
    blank has none."""
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def turns(texts: pa.Array) -> pa.Array:
        return pa.array([parse_transcript(t.as_py() or "", model) for t in texts], kind)

    return turns(text)


def rendered(turns: Column | str) -> Column:
    """Turns in canonical form: ``<|role|>``, the text and ``<|end|>``, each on its own line."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n")


def states_of_turns(turns: DataFrame) -> DataFrame:
    """``transcript, text, states`` from labelled turns ``(transcript, turn, role, text)``, whose
    texts still carry their markers: what ``fit_transcript_model`` learns from. Lines of a
    turn whose role is NULL or not in ROLES have the state NULL."""
    lines = F.size(F.split("text", "\n"))
    state = 2 * (F.nullif(F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")), F.lit(0)) - 1)
    states = F.concat(F.array(state + 1), F.array_repeat(state, lines - 1)).cast("array<int>")
    said = turns.filter(F.col("text").isNotNull()).select("transcript", F.struct("turn", "text", states.alias("states")).alias("t"))
    said = said.groupBy("transcript").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return said.select("transcript", F.array_join("t.text", "\n").alias("text"), F.flatten("t.states").alias("states"))
