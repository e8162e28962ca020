"""DataFrame -> DataFrame analyses.

Analyses of the message table take ``by``, the grouping columns: ``["archive_id"]``
answers for each export, ``["account_id"]`` for each account and ``[]`` for the
whole corpus.  Every result is a plain, declarative plan for Catalyst.
"""
