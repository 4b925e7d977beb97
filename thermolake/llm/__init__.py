"""Training-data preparation: quality rules, duplicate removal, decontamination,
language and licence detection, corpus scoring and sequence packing.

Each module holds one operator over DataFrames and the job that applies it to
the stored tables. Nothing outside this subpackage imports it.
"""
