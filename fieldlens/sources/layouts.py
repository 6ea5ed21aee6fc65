"""Published column layouts of the current (v2) survey forms.

Question maps refer to answers by position in these layouts, so the lists
must match the forms exactly; they are stated here in form order.
"""

from __future__ import annotations

# Tree species asked about in the parent form, in form order.
SPECIES = ["mango", "jackfruit", "bamboo", "rattan", "tamarind", "durian", "cashew", "neem",
           "teak", "sappan", "bael", "moringa", "coconut", "betel", "banana", "pepper"]

# Parent form v2: 19 leading questions, use and volume per species, timber
# volume for the first eight species, then the closing questions.
PARENT_V2 = (["SubmissionDate", "start", "end", "today", "consent", "username", "deviceid",
              "phonenumber", "_age", "Input_Farm_ID", "farmer_name", "farmer_surname",
              "Input_Surveyor_ID", "_roles_multiple", "gender", "farmer_signature",
              "farmer_photo", "plot_photo", "farm_gps"]
             + [f"species_use_{s}" for s in SPECIES]
             + [f"species_volume_{s}" for s in SPECIES]
             + [f"species_timber_volume_{s}" for s in SPECIES[:8]]
             + ["species_text_other", "somrom_count", "rubber_plot_count", "PGS_total_yield_daily",
                "PGS_tenure_status", "PGS_certified", "PGS_group_member", "PGS_inspection_result",
                "PGS_market_channel", "instanceID", "KEY", "DeviceID"])

# Rubber plot repeat group (plot_plot_section appears twice in the form).
PLOTS_V2 = ["plot_shape", "plot_plot_section", "plot_edge-Latitude", "plot_edge-Longitude",
            "plot_edge-Altitude", "plot_edge-Accuracy", "plot_area_rai", "plot_PGS_tenure",
            "plot_PGS_yield_day", "plot_crop_main", "plot_date_planted", "plot_date_first_tap",
            "plot_date_survey", "plot_plot_section", "PARENT_KEY", "KEY"]

# Mixed garden (somrom) repeat group.
SOMROM_V2 = ["somrom_geospatial", "somrom_crops", "somrom_trees", "somrom_diversity",
             "somrom_water", "somrom_notes", "PARENT_KEY", "KEY"]

V2_HEADERS = {"parent": PARENT_V2, "plots": PLOTS_V2, "somrom": SOMROM_V2}
