"""Render conversations as training text with loss masks using a compiled chat template, and parse them back."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lacuna.errors import InputError
from lacuna.llm.batches import iter_text_slices
from lacuna.llm.corpus import sanitize_text
from lacuna.llm.templates import RenderBuffer, Renderer, compile_template

CHUNK_SCHEMA = "conv_id BIGINT, first_turn BIGINT, text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
DIGEST_SCHEMA = "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT"

# Soft limit on characters per chunk. A chunk ends after the turn that reaches it.
CHUNK_CHARS = 2**17

# Maximum number of rows per output batch.
BATCH_ROWS = 256


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, the control strings that its `escape` filter escapes, and the constants it references.

    `split_turns` parses formatted text into a (role, text) pair per turn, without unescaping.
    """

    template: str
    controls: tuple[str, ...]
    split_turns: Callable[[str], Iterable[tuple[str, str]]]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        reserved = {control[:1] for control in self.controls} | {"\\"}
        if not self.controls or any(
            len(control) < 2 or reserved & set(control[1:]) for control in self.controls
        ):
            raise InputError(
                "a control string needs a first character that no other place in one has, and a second"
            )
        self.renderer()

    def renderer(self) -> Renderer:
        return compile_template(self.template, self.constants, {"escape": self.escape})

    def escape(self, text: str) -> str:
        """Insert a backslash after the first character of each control string, including already escaped ones."""
        return self._breaks.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._breaks.sub(lambda match: match[0].removesuffix("\\"), text)

    @cached_property
    def _breaks(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(ctrl[0])}\\*+(?={re.escape(ctrl[1:])})"
                for ctrl in self.controls
            )
        )


def _split_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    pattern = r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[TEXT\](.*?)\[/ROLE\]|(.*?)</s>"
    for match in re.finditer(pattern, text.removeprefix("<s>"), re.DOTALL):
        yield {1: "user", 3: match[2], 4: "assistant"}[match.lastindex], match[
            match.lastindex
        ]


INSTRUCT_FORMAT = ChatFormat(
    template=(
        "{{ bos_token }}{% for message in messages %}"
        "{% if message.role == 'user' %}[INST] {{ message.content | escape }} [/INST]"
        "{% elif message.role == 'assistant' %}"
        "{% generation %}{{ message.content | escape }}{{ eos_token if loss_on_eos else '' }}{% endgeneration %}"
        "{% if not loss_on_eos %}{{ eos_token }}{% endif %}"
        "{% else %}[ROLE]{{ message.role | escape }}[TEXT]{{ message.content | escape }}[/ROLE]"
        "{% endif %}{% endfor %}"
    ),
    controls=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/ROLE]"),
    split_turns=_split_instruct_turns,
    constants={"bos_token": "<s>", "eos_token": "</s>", "loss_on_eos": False},
)


def format_conversations(
    turns: DataFrame, chat: ChatFormat = INSTRUCT_FORMAT, turns_per_chunk: int = 64
) -> DataFrame:
    """Render `conv_id, turn, role, text` rows as `conv_id, first_turn, text, loss_spans`.

    Each conversation is split into chunks of whole turns. Concatenating them in `first_turn` order (a
    zero-based position) gives the full text. A new chunk starts every `turns_per_chunk` turn numbers, to
    spread very large conversations across tasks, and whenever a chunk reaches `CHUNK_CHARS`. Loss spans
    are code point offsets within their chunk.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows count as separate turns. Rows with a null `conv_id` form a single conversation.
    Extra columns are ignored, and an empty input produces no rows.
    """
    turns = turns.selectExpr("BIGINT(conv_id)", "BIGINT(turn)", "role", "text")
    turns = turns.withColumns({"role": sanitize_text("role"), "text": sanitize_text()})
    turns = turns.withColumn(
        "section", expr(f"struct(conv_id, turn DIV {turns_per_chunk} AS number)")
    )

    conv_window = Window.partitionBy("section.conv_id")
    offset = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("section.number"))
    ) - col("count")
    sections = turns.groupBy("section").count()
    sections = sections.select(
        "section",
        offset.alias("before"),
        F.sum("count").over(conv_window).alias("length"),
    )

    order = asc_nulls_last("turn"), "role", "text"
    position = (
        col("before")
        + row_number().over(Window.partitionBy("section").orderBy(*order))
        - 1
    )
    indexed = (
        turns.join(sections, "section")
        .withColumn("position", position)
        .sortWithinPartitions("section", *order)
    )
    return _map_rows(
        indexed.drop("section", "turn"), partial(_render_chunks, chat), CHUNK_SCHEMA
    )


def parse_turns(chunks: DataFrame, chat: ChatFormat = INSTRUCT_FORMAT) -> DataFrame:
    """Parse formatted chunks into `conv_id, turn, role, text` rows, with turns numbered from 0."""

    def parse_chunks(rows: Iterator[dict]) -> Iterator[tuple]:
        for chunk in rows:
            for turn, (role, text) in enumerate(
                chat.split_turns(chunk["text"]), chunk["first_turn"]
            ):
                yield chunk["conv_id"], turn, chat.unescape(role), chat.unescape(text)

    return _map_rows(
        chunks, parse_chunks, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def audit_conversations(
    chunks: DataFrame, chat: ChatFormat = INSTRUCT_FORMAT
) -> DataFrame:
    """Compute per-conversation counts and digests of formatted chunks, for validation against the source.

    `turns_sha256` hashes each turn as role, newline, text, newline. `loss_sha256` hashes the unescaped text
    of all loss spans. Hashing is sequential, so each conversation is streamed through a single task.
    """

    def digest(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, conv_chunks in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for chunk in conv_chunks:
                for role, text in chat.split_turns(chunk["text"]):
                    turns_hash.update(
                        f"{chat.unescape(role)}\n{chat.unescape(text)}\n".encode()
                    )
                    n_turns += 1
                for span in chunk["loss_spans"]:
                    loss_text = chat.unescape(
                        chunk["text"][span["start"] : span["end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
                formatted_chars += len(chunk["text"])
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return _map_rows(
        chunks.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn"),
        digest,
        DIGEST_SCHEMA,
    )


def _render_chunks(chat: ChatFormat, rows: Iterator[dict]) -> Iterator[tuple]:
    render = chat.renderer()
    for (conv_id, section_offset), turns in groupby(
        rows, itemgetter("conv_id", "before")
    ):
        buffer = RenderBuffer()
        first_turn = section_offset
        for turn in turns:
            if buffer.length >= CHUNK_CHARS:
                yield conv_id, first_turn, "".join(buffer.parts), buffer.spans
                buffer = RenderBuffer()
                first_turn = turn["position"]
            render(buffer, turn["role"], turn["text"], turn["position"], turn["length"])
        yield conv_id, first_turn, "".join(buffer.parts), buffer.spans


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through the generator `func`. Requires a `text` column."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in iter_text_slices(batches) for row in batch.to_pylist())
        for results in batched(func(rows), BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(process_partition, schema)
