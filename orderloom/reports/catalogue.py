"""Registry of store reports by name, for callers that select one at run time."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderloom.operators.scope import Scope
from orderloom.reports import (
    customers,
    details,
    estimates,
    lifecycle,
    marketing,
    payments,
    products,
    sales,
    shipping,
    trends,
)
from orderloom.sources.store import Store
from orderloom.sources.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PROMOTIONS,
    SHIPMENTS,
    SKUS,
    Table,
)


@dataclass(frozen=True)
class Report:
    """A report function and the input tables passed to it before the scope argument."""

    compute: Callable[..., DataFrame]
    tables: tuple[Table, ...] = (ORDERS,)

    @property
    def options(self) -> list[str]:
        """The names of the report function's parameters that follow the scope."""
        return list(inspect.signature(self.compute).parameters)[len(self.tables) + 1 :]

    def run(self, store: Store, scope: Scope, **options: object) -> DataFrame:
        """Run the report against a single version of the store."""
        return self.compute(*map(store.read, self.tables), scope, **options)


# Reports shown on the shop's dashboard.
DASHBOARD = {
    "sales_summary": Report(sales.sales_summary),
    "order_series": Report(sales.order_series),
    "top_products": Report(products.top_products, (ORDERS, ITEMS, SKUS, PRODUCTS)),
    "customer_base": Report(lifecycle.customer_base),
    "top_customers": Report(customers.top_customers, (ORDERS, CUSTOMERS)),
    "customer_types": Report(customers.customer_types, (ORDERS, CUSTOMERS)),
    "monthly_retention": Report(lifecycle.monthly_retention),
    "cohort_matrix": Report(
        lambda orders, scope: lifecycle.build_cohort_matrix(orders, scope).cells
    ),
    "new_vs_returning": Report(lifecycle.new_vs_returning),
    "utm_performance": Report(marketing.utm_performance),
    "coupon_performance": Report(marketing.coupon_performance, (ORDERS, PROMOTIONS)),
    "promotion_performance": Report(
        marketing.promotion_performance, (ORDERS, PROMOTIONS)
    ),
    "shipping_breakdown": Report(shipping.shipping_breakdown, (ORDERS, SHIPMENTS)),
    "payment_breakdown": Report(payments.payment_breakdown, (ORDERS, PAYMENTS)),
}

REPORTS = DASHBOARD | {
    "months": Report(lifecycle.months_in_scope),
    "order_details": Report(details.order_details, (ORDERS, CUSTOMERS)),
    "line_details": Report(details.line_details, (ORDERS, ITEMS)),
    "period_comparison": Report(trends.period_comparison),
    "rolling_summary": Report(trends.rolling_summary),
    "channel_performance": Report(sales.channel_performance),
    "status_funnel": Report(sales.status_funnel),
    "sales_cube": Report(sales.sales_cube),
    "order_value_quantiles": Report(estimates.order_value_quantiles),
    "discount_depth": Report(products.discount_depth, (ORDERS, ITEMS, PRODUCTS)),
    "sku_affinity": Report(products.sku_affinity, (ORDERS, ITEMS)),
    "coupon_attribution": Report(marketing.coupon_attribution, (ORDERS, PROMOTIONS)),
    "acquisition_source_value": Report(marketing.acquisition_source_value),
    "delivery_lead_time": Report(shipping.delivery_lead_time, (ORDERS, SHIPMENTS)),
    "installment_breakdown": Report(payments.installment_breakdown, (ORDERS, PAYMENTS)),
    "lifetime_value": Report(customers.lifetime_value),
    "rfm_scores": Report(customers.rfm_scores),
    "customer_months": Report(lifecycle.customer_months),
    "cohort_value_curve": Report(lifecycle.cohort_value_curve),
}
