"""The audit log of schedule loads."""
