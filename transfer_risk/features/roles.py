"""The sender and recipient roles of a transfer. An account's history is tracked separately for each role."""

from typing import NamedTuple


class Role(NamedTuple):
    name: str
    account: str
    counterparty: str
    counterparties: str

    @property
    def unique_counterparties(self) -> str:
        """The name of the feature that counts this party's distinct prior counterparties."""
        return f"{self.name}_prev_unique_{self.counterparties}"


SENDER = Role(
    "sender",
    account="user_id",
    counterparty="recipient_id",
    counterparties="recipients",
)
RECIPIENT = Role(
    "recipient",
    account="recipient_id",
    counterparty="user_id",
    counterparties="senders",
)
ROLES = (SENDER, RECIPIENT)

BOTH_PARTIES_NOT_NULL = "user_id IS NOT NULL AND recipient_id IS NOT NULL"

# SQL generator that unpivots a transfer into a sender row and a recipient row.
UNPIVOT_PARTIES = (
    "stack(2, 'sender', user_id, 'recipient', recipient_id) AS (party_role, account_id)"
)
