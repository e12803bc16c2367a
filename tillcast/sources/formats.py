"""Reader and writer options that let tables round-trip without loss."""

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless nullValue is
# overridden, so set it to a Unicode noncharacter.
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": "true", "nullValue": "\uffff"},
}
