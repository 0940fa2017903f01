"""The experiment specification: event vocabulary, metrics and thresholds.

Every operator takes an ``ExperimentSpec``; the defaults describe the onboarding
funnel the platform was built for.  Changing a field (another control label, a
stricter sample-ratio threshold) changes the analysis without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ExperimentSpec:
    # Event names of the funnel, in funnel order.
    exposure_event: str = "experiment_exposed"
    signup_started_event: str = "signup_started"
    signup_event: str = "signup_completed"
    onboarding_started_event: str = "onboarding_started"
    activation_event: str = "onboarding_completed"
    feature_used_event: str = "feature_used"
    subscription_event: str = "subscription_started"
    # Guardrail events.
    error_event: str = "page_error"
    support_event: str = "support_contacted"
    cancel_event: str = "subscription_cancelled"
    # The arm every treatment is compared with.
    control_label: str = "control"
    # Segment columns that a one-way segment analysis may use.
    segment_columns: tuple[str, ...] = ("device_type", "traffic_source", "plan_type", "country")
    # Significance level of the ship rule and the z multiplier of the 95% interval.
    alpha: float = 0.05
    interval_z: float = 1.96
    # Sample-ratio checks pass when their p-value is at least this.
    srm_alpha: float = 0.01
    # Power analysis: two-sided 5% level and 80% power.
    power_z_alpha: float = 1.959964
    power_z_beta: float = 0.841621
    # Relative lift the sample-size planner aims to detect.
    target_relative_lift: float = 0.10

    @property
    def known_events(self) -> tuple[str, ...]:
        """The full event vocabulary accepted as well-formed names."""
        return (
            self.exposure_event,
            self.signup_started_event,
            self.signup_event,
            self.onboarding_started_event,
            self.activation_event,
            "feature_viewed",
            self.feature_used_event,
            self.subscription_event,
            self.error_event,
            self.support_event,
            self.cancel_event,
        )


DEFAULT_SPEC = ExperimentSpec()
