"""Operators that turn a raw text corpus into training data: quality
rules, deduplication at line, passage and document level, benchmark
decontamination, pseudonyms for personal data, token counts, web page
text, chat formatting and source mixing.

Every operator takes DataFrames and column names and reads only the
columns it names, so other columns of the input may have any name.
"""
