"""Jobs that analyse employee activity logs."""

from tallyforge.plans.insider.devices import foreign_pc_use, usb_incident_evidence
from tallyforge.plans.insider.hours import tidy_hours_file

__all__ = [
    "foreign_pc_use",
    "tidy_hours_file",
    "usb_incident_evidence",
]
