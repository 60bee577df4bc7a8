"""The cleaned views of a raw folder that the jobs start from."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from fundloom.plans.cleaning import master, performance, prices, transactions
from fundloom.plans.feed import payloads
from fundloom.sources.raw_folder import RawFolder


class FundData(RawFolder):
    """A raw folder seen through the cleaning rules. Every view is a lazy plan; nothing is cached."""

    @cached_property
    def master(self) -> DataFrame:
        """All rows of the fund master."""
        return master.parse_master(self.dataset("fund_master"))

    @cached_property
    def funds(self) -> DataFrame:
        """One row per listed fund."""
        return master.deduplicate_funds(self.master)

    @cached_property
    def quotes(self) -> DataFrame:
        """All usable price rows."""
        return prices.quotes(self.dataset("nav_history"))

    @cached_property
    def observations(self) -> DataFrame:
        """One price per fund and priced day."""
        return prices.observations(self.quotes)

    @cached_property
    def daily_nav(self) -> DataFrame:
        """One price per fund and calendar day."""
        return prices.daily_nav(self.observations)

    @cached_property
    def transactions(self) -> DataFrame:
        """All valid transactions."""
        return transactions.get_valid_transactions(
            self.dataset("investor_transactions")
        )

    @cached_property
    def trades(self) -> DataFrame:
        """The transactions that move an investor's units in a fund."""
        return transactions.trades(self.transactions)

    @cached_property
    def performance(self) -> DataFrame:
        """All reported performance rows."""
        return performance.parse_performance(self.dataset("scheme_performance"))

    @cached_property
    def aum_points(self) -> DataFrame:
        """One AUM per fund and reporting date."""
        return performance.aum_points(self.performance)

    @cached_property
    def feed_observations(self) -> DataFrame:
        """One price per fund and day from the landed feed payloads."""
        return payloads.feed_observations(payloads.parse_payloads(self.payloads()))
