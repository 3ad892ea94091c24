"""Labels assigned to leads during underwriting. Downstream systems depend on their exact spelling."""

from enum import StrEnum

from creditloom.functions.sql import Sql, literal


class Label(StrEnum):
    """A string constant that rules both emit and compare against."""

    @property
    def sql(self) -> Sql:
        """The label as a SQL literal."""
        return literal(self.value)


class Decision(Label):
    """Scoring outcomes. OD is a customer override, IC is an income change and MT is a region."""

    APPROVE = "Approve"
    REASSESSED = "Approve After Income Reassessment"
    OVERRIDE = "Approve- OD"
    OVERRIDE_REASSESSED = "Approve After IC- OD"
    REGIONAL = "Approve After IC- MT"
    UNAFFORDABLE = "FOIR"
    OVERDUE = "Overdue&WriteOff"
    OVER_2_LENDERS = "More than 2 Lenders"
    OVER_3_LENDERS = "More than 3 Lenders"
    OVER_4_LENDERS = "More than 4 Lenders"
    HIGH_EXPOSURE = "High Outstanding"
    POOR_SCORE = "Poor Credit Score"
    OVERRIDE_REJECTED = "Reject- OD"


class TriageRoute(Label):
    """Triage routes for applications that cannot proceed directly to approval."""

    BUREAU_ISSUE = "CB Issues"
    RESCORE = "Model Run"
    REJECTED = "Rejections"


class ClearanceStatus(Label):
    """Result of the pre-payout checks for an approved lead."""

    NO_APPRAISAL = "CAMS Not Filled"
    IDENTITY_ISSUE = "KYC/ Bank Issue"
    PASSED = "Passed"
