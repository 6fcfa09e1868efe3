"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library depends on this package. Its README lists the operators.

All operators follow the same conventions. Null text is treated as an empty string. A word is a run
of characters other than ASCII space, tab, line feed, vertical tab, form feed and carriage return.
Every input row gets its own result, including duplicate rows and rows with a null id. A column
added by an operator overwrites any input column with the same name.
"""
