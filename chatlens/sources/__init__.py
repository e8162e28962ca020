"""Readers for the export tables and for raw ZIP archives."""

from chatlens.sources.tables import (channel_names, chat_messages, corrected_members, export_members,
                                     exports, letter_baseline, read_table)

__all__ = ["channel_names", "chat_messages", "corrected_members", "export_members",
           "exports", "letter_baseline", "read_table"]
