"""Operators that prepare a text corpus for language model training. The warehouse does not depend on them.

Every operator returns an empty result for empty input. Operators that return their input columns pass
any extra columns through unchanged, except that an output column overwrites an input column of the same name.
"""
