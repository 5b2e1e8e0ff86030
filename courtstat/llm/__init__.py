"""Operations for preparing language-model training text at scale.

Every operator takes and returns DataFrames. Documents are rows with `doc_id`
(bigint) and `text`; other columns are carried along or ignored.
"""
