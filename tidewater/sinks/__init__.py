"""Sinks: text files, message brokers, JDBC tables, user writers and labelled outputs."""
