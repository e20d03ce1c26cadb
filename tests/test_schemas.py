"""Output types of the published tables and check results."""

import pytest

from medalstar.plans import jobs

MONEY0 = "decimal(38,0)"
MONEY2 = "decimal(38,2)"
FACT = (
    "vendor_id:bigint,ratecode_id:bigint,store_and_fwd_flag:string,date_id:bigint,taxi_id:bigint,"
    "pickup_location_id:bigint,dropoff_location_id:bigint,payment_type:bigint,passenger_count_id:bigint,"
    "trip_distance:double,pickup_datetime:timestamp_ntz,dropoff_datetime:timestamp_ntz,"
    + ",".join(f"{c}:{{m}}" for c in ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                      "congestion_surcharge", "improvement_surcharge", "airport_fee", "total_amount"])
)
CHECKS = "dataset:string,metric:string,column_name:string,value:double,threshold:double,passed:boolean"
VERDICT = "test:string,status:string,result:bigint"

EXPECTED = {
    "dim_passenger_count": "passenger_count_id:bigint,passenger_count:bigint",
    "dim_taxi": "taxi_id:bigint,taxi:string",
    "dim_date": "date_id:bigint,full_date:date,month:bigint,day:bigint,dayofweek:string",
    "dim_payment_type": "payment_type:bigint,name:string",
    "dim_location": "locationid:bigint,zonename:string,borough:string,servicezone:string,affluencerating:string",
    "fact_trips": FACT.format(m=MONEY0),
    "fact_trips_cents": FACT.format(m=MONEY2),
    "gold_general_kpi": f"full_date:date,taxi:string,fare_amount:{MONEY0},total_amount:{MONEY0},trip_distance:double,"
    f"congestion_surcharge:{MONEY0},improvement_surcharge:{MONEY0}",
    "gold_map_analysis": "full_date:date,taxi:string,trip_distance:double,pickup_location_id:bigint,dropoff_location_id:bigint,"
    "zonename:string,borough:string,affluencerating:string",
    "bronze_checks": CHECKS,
    "silver_checks": CHECKS,
    "bronze_verdict": VERDICT,
    "silver_verdict": VERDICT,
    "all_suites_verdict": VERDICT,
    "check_rules_results": "rule_id:bigint,suite:string,dataset:string,value:double,passed:boolean",
    "full_run": "table_name:string,status:string,row_count:bigint,outcome:string",
    "hourly_demand": "taxi:string,dayofweek:string,hour:int,trips:bigint",
    "top_pickup_zones_per_day": "full_date:date,rank:int,pickup_location_id:bigint,trips:bigint",
    "tip_rate_by_payment": f"taxi:string,name:string,trips:bigint,fare_amount:{MONEY2},tip_amount:{MONEY2},tip_rate:double",
    "zone_revenue_rank_by_borough": f"borough:string,pickup_location_id:bigint,trips:bigint,total_amount:{MONEY0},revenue_rank:int",
    "feed_schema_comparison": "dataset:string,position:bigint,column_name:string,data_type:string",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_types(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert df.schema.simpleString() == f"struct<{EXPECTED[name]}>"
