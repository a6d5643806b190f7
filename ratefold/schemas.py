"""Column names, types and fixed texts shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight ';'-separated fields of a daily rate file, in file order.
FIELDS = [
    "dtReferencia",
    "coMoeda",
    "tpMoeda",
    "noMoeda",
    "txCompra",
    "txVenda",
    "parCompra",
    "parVenda",
]
RATE_FIELDS = ["txCompra", "txVenda", "parCompra", "parVenda"]
TEXT_FIELDS = ["tpMoeda", "noMoeda"]

# Declared read schema of a daily file: an integer code, everything else text.
FILE_SCHEMA = T.StructType(
    [
        T.StructField("dtReferencia", T.StringType()),
        T.StructField("coMoeda", T.IntegerType()),
        T.StructField("tpMoeda", T.StringType()),
        T.StructField("noMoeda", T.StringType()),
        T.StructField("txCompra", T.StringType()),
        T.StructField("txVenda", T.StringType()),
        T.StructField("parCompra", T.StringType()),
        T.StructField("parVenda", T.StringType()),
    ]
)
# The same file read as plain text, for the strict profile.
TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])

# Holds at most 7 integer digits.
RATE_TYPE = T.DecimalType(15, 8)

# The quote table (target), in stored column order.
TARGET_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("coMoeda", T.IntegerType()),
        T.StructField("dtReferencia", T.DateType()),
        T.StructField("dtExecucaoDag", T.TimestampNTZType()),
        T.StructField("tpMoeda", T.StringType()),
        T.StructField("noMoeda", T.StringType()),
        T.StructField("txCompra", RATE_TYPE),
        T.StructField("txVenda", RATE_TYPE),
        T.StructField("parCompra", RATE_TYPE),
        T.StructField("parVenda", RATE_TYPE),
    ]
)
TARGET_COLUMNS = [f.name for f in TARGET_SCHEMA.fields]
# The quote columns without the feed and the load time.
QUOTE_COLUMNS = [
    "coMoeda",
    "dtReferencia",
    "tpMoeda",
    "noMoeda",
    "txCompra",
    "txVenda",
    "parCompra",
    "parVenda",
]
# Partition column of the stored quote table.
TARGET_PARTITION = "dtReferencia"

# The audit log, in stored column order.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("coControleExecucao", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("dtExecucao", T.TimestampNTZType()),
        T.StructField("noArquivo", T.StringType()),
        T.StructField("dsObservacao", T.StringType()),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]
AUDIT_TEXT_MAX = 200

# Texts that mean "no value" in a strict read: the missing-value tokens a
# pandas CSV reader recognises, as the strict profile treats them.
NULL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"]

# Audit messages, stored verbatim (Portuguese, as the quote table's users read them).
MSG_SUCCESS = "Sucesso: {n} registros carregados"
MSG_REPLACED = "{deleted} registros deletados, {loaded} carregados"
MSG_NOT_FOUND = "Arquivo não encontrado no Banco Central"
MSG_ERROR_PREFIX = "Erro ao carregar: "

# Volume gate verdicts and messages.
GATE_THRESHOLD = 1000
VERDICT_OK = "valido"
VERDICT_LOW = "nvalido"
VERDICT_ERROR = "error"
MSG_GATE_OK = "Quantidade OK"
MSG_GATE_LOW = "Quantidade não OK"

# Load time is stamped as the run time minus a fixed offset of three hours.
LOAD_TIME_SHIFT_HOURS = 3
# A daily run starts at 20:00 and handles the previous date.
RUN_HOUR = 20

DEFAULT_AS_OF = "2026-01-15 20:00:00"
DEFAULT_DAY = "2025-03-14"
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-12-31"
DEFAULT_LATEST_AS_OF = "2025-06-11 20:30:00"
